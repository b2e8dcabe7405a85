-- Monthly events per five-degree cell, months without events filled, with month-over-month change.
with e as (
    select cast(5 * floor(c[2] / 5) as int) as cell_lat, cast(5 * floor(c[1] / 5) as int) as cell_lon,
           cast(date_trunc('month', make_timestamp(time * 1000)) as date) as month
    from (select mag, time, try_cast(coordinates as double[]) as c from raw_quakes)
    where mag is not null and time is not null and c[2] between -90 and 90 and c[1] between -180 and 180
), g as (select cell_lat, cell_lon, month, count(*) as events from e group by all),
span as (select cell_lat, cell_lon, min(month) as lo, max(month) as hi from g group by all),
m as (select cell_lat, cell_lon, cast(unnest(generate_series(lo, hi, interval 1 month)) as date) as month from span),
f as (select m.cell_lat, m.cell_lon, m.month, coalesce(g.events, 0) as events
      from m left join g using (cell_lat, cell_lon, month))
select cell_lat, cell_lon, month, events,
       lag(events) over (partition by cell_lat, cell_lon order by month) as prior_events,
       events - lag(events) over (partition by cell_lat, cell_lon order by month) as change
from f
