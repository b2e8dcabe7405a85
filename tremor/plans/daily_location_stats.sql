-- Daily statistics per UTC day and location, ranked by event count; exact decimal rounding.
with s as (
    select id, mag, sig, tsunami, make_timestamp(time * 1000) as ts, try_cast(coordinates as double[]) as c
    from raw_quakes where mag is not null and id is not null and time is not null
), f as (
    select id, mag, sig, tsunami, ts,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[2] = 0 then 0.0 else c[2] end) end as latitude,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[1] = 0 then 0.0 else c[1] end) end as longitude,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[3] = 0 then 0.0 else c[3] end) end as depth
    from s
), g as (
    select cast(ts as date) as event_date, latitude, longitude, depth, count(id) as event_count,
           sum(cast(mag as decimal(18, 6))) as s, max(mag) as max_magnitude, min(mag) as min_magnitude,
           cast(sum(sig) as bigint) as total_significance, cast(sum(tsunami) as bigint) as tsunami_events
    from f group by all
), d as (
    select event_date, latitude, longitude, depth, event_count,
           sign(s) * ((abs(cast(s * 1000000 as bigint)) * 2 + event_count * 1000) // (event_count * 2000))
               / 1000e0 as avg_magnitude,
           max_magnitude, min_magnitude, total_significance, tsunami_events,
           cast(rank() over (partition by event_date order by event_count desc) as int) as daily_location_rank,
           cast(round(s, 2) as double) as activity_score
    from g
)
select * from d order by event_date desc, activity_score desc
