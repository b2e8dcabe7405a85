-- Events per network and depth class.
with s as (select net, mag, try_cast(coordinates as double[])[3] as d from raw_quakes)
select net,
       case when d is null then 'unknown' when d < 0 then 'above_surface' when d < 70 then 'shallow'
            when d < 300 then 'intermediate' else 'deep' end as depth_class,
       count(*) as events, avg(mag) as mean_magnitude, max(d) as max_depth
from s group by all
