-- Lag from origin to first fetch, per UTC day of first fetch; median at rank ceil(n/2).
with s as (select id, fetched_at, fetch_id, properties.time as origin from quake_snapshots
           where properties is not null),
f as (select id, min(fetched_at) as ff, first(origin order by fetched_at, fetch_id) as origin from s group by id),
l as (select cast(timezone('UTC', ff) as date) as fetch_day, (epoch_us(ff) - origin * 1000) / 3.6e9 as lag_hours
      from f where origin is not null),
r as (select *, row_number() over (partition by fetch_day order by lag_hours) as rn,
             count(*) over (partition by fetch_day) as n from l)
select fetch_day, count(*) as events, count(*) filter (where lag_hours > 168) as late_events,
       max(lag_hours) filter (where rn = ceil(n * 0.5)) as median_lag_hours, max(lag_hours) as max_lag_hours
from r group by fetch_day
