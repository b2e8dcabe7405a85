-- Events per 0.1 magnitude bin and event type with the count at or above each bin.
with b as (
    select lower(trim(type)) as event_type, cast(floor(cast(mag as decimal(30, 12)) * 10) as bigint) as bin
    from raw_quakes where mag between -2 and 10
), g as (select event_type, bin, count(*) as events from b group by all)
select event_type, cast(bin as double) / 10 as bin_start, events,
       sum(events) over (partition by event_type order by bin desc
                         rows between unbounded preceding and current row) as cumulative_events
from g
