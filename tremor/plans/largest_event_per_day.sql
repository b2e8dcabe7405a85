-- Strongest event of each UTC day and the day's event count.
with s as (
    select id, mag, place, make_timestamp(time * 1000) as ts, try_cast(coordinates as double[]) as c
    from raw_quakes where mag is not null and time is not null
)
select cast(ts as date) as event_date,
       first(id order by mag desc, ts asc, id asc) as id,
       first(mag order by mag desc, ts asc, id asc) as magnitude,
       first(place order by mag desc, ts asc, id asc) as place,
       first(c[2] order by mag desc, ts asc, id asc) as latitude,
       first(c[1] order by mag desc, ts asc, id asc) as longitude,
       count(*) as events_that_day
from s group by all
