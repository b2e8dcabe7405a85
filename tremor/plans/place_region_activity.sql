-- Events per region named after the last comma of the place, case and spacing ignored.
with r as (
    select lower(trim(regexp_replace(regexp_extract(place, '[^,]*$'), '\s+', ' ', 'g'))) as region, mag, net
    from raw_quakes where place is not null
)
select region, count(*) as events, count(mag) as with_magnitude, max(mag) as max_magnitude,
       count(distinct net) as networks
from r where region <> '' group by region
