-- Share of each event type per UTC month, case variants merged.
with g as (
    select cast(date_trunc('month', make_timestamp(time * 1000)) as date) as month,
           coalesce(lower(trim(type)), 'unknown') as event_type, count(*) as events, avg(mag) as mean_magnitude
    from raw_quakes where time is not null group by all
)
select month, event_type, events, events / sum(events) over (partition by month) as share, mean_magnitude
from g
