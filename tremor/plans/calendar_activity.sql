-- Weekly (Monday-based) activity over [2024-01-01, 2025-01-01), empty weeks included.
with w as (select cast(range as date) as week_start
           from range(timestamp '2024-01-01', timestamp '2025-01-01', interval 7 day)),
e as (select cast(make_timestamp(time * 1000) as date) as d, mag, type from raw_quakes
      where mag is not null and time is not null),
g as (select cast(date_trunc('week', d) as date) as week_start, count(*) as events,
             count(*) filter (where lower(trim(type)) = 'quarry blast') as quarry_blasts,
             max(mag) as max_magnitude, count(distinct d) as active_days
      from e where d >= date '2024-01-01' and d < date '2025-01-01' group by 1)
select w.week_start, coalesce(events, 0) as events, coalesce(quarry_blasts, 0) as quarry_blasts,
       max_magnitude, cast(coalesce(active_days, 0) as int) as active_days
from w left join g using (week_start)
