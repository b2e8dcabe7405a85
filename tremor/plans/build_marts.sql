-- Rows written per model for a build with run date 2024-06-01.
with state as (select id, mag, sig, tsunami, time, try_cast(coordinates as double[]) as c from raw_quakes), f as (
    select id, mag, sig, tsunami, ts,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[2] = 0 then 0.0 else c[2] end) end as latitude,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[1] = 0 then 0.0 else c[1] end) end as longitude,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[3] = 0 then 0.0 else c[3] end) end as depth
    from (select id, mag, sig, tsunami, make_timestamp(time * 1000) as ts, c from state
          where mag is not null and id is not null and time is not null)
), g as (
    select cast(ts as date) as event_date, latitude, longitude, depth, count(id) as event_count,
           sum(cast(mag as decimal(18, 6))) as s, max(mag) as max_magnitude, min(mag) as min_magnitude,
           cast(sum(sig) as bigint) as total_significance, cast(sum(tsunami) as bigint) as tsunami_events
    from f group by all
),
loc as (
    select distinct case when c[2] = 0 then 0.0 else c[2] end as a, case when c[1] = 0 then 0.0 else c[1] end as b,
                    case when c[3] = 0 then 0.0 else c[3] end as d
    from state
)
select 'stg_quakes' as model, count(*) as row_count from raw_quakes
union all select 'dim_date', datediff('day', date '2000-01-01', date '2024-06-01')
union all select 'dim_location', count(*) from loc
union all select 'dim_source', count(*) from (select distinct net, code from raw_quakes)
union all select 'fact_quakes', count(*) from raw_quakes where mag is not null and id is not null
union all select 'daily_location_stats', count(*) from g
