-- Bursts of 5+ events per 0.1-degree cell separated by gaps longer than 6 hours.
with e as (
    select cast(floor(cast(c[2] as decimal(30, 12)) * 10) as int) as cell_lat10,
           cast(floor(cast(c[1] as decimal(30, 12)) * 10) as int) as cell_lon10,
           make_timestamp(time * 1000) as ts, mag
    from (select mag, time, try_cast(coordinates as double[]) as c from raw_quakes)
    where mag is not null and time is not null and c[2] between -90 and 90 and c[1] between -180 and 180
), g as (
    select *, case when lag(ts) over w is null or ts - lag(ts) over w > interval 6 hour then 1 else 0 end as brk
    from e window w as (partition by cell_lat10, cell_lon10 order by ts)
), q as (
    select *, sum(brk) over (partition by cell_lat10, cell_lon10 order by ts
                             rows between unbounded preceding and current row) as seq
    from g
)
select cell_lat10, cell_lon10, min(ts) as start_time, max(ts) as end_time, count(*) as events,
       max(mag) as max_magnitude
from q group by cell_lat10, cell_lon10, seq having count(*) >= 5
