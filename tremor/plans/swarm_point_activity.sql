-- Daily activity at exact epicentres holding at least 1% of located events.
with e as (
    select mag, net, make_timestamp(time * 1000) as ts,
           case when c[2] = 0 then 0.0 else c[2] end as latitude,
           case when c[1] = 0 then 0.0 else c[1] end as longitude,
           case when c[3] = 0 then 0.0 else c[3] end as depth
    from (select mag, net, time, try_cast(coordinates as double[]) as c from raw_quakes)
    where c[1] is not null and c[2] is not null and c[3] is not null and time is not null
), p as (
    select latitude, longitude, depth from e group by all
    having count(*) >= 0.01 * (select count(*) from e)
)
select latitude, longitude, depth, cast(ts as date) as event_date, count(*) as events,
       max(mag) as max_magnitude, count(distinct net) as net_count
from e join p using (latitude, longitude, depth) group by all
