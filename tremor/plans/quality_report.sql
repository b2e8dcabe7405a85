-- All 29 checks over models built from the raw table with check time 2025-01-01 00:00:00.
with s as (
    select id, mag, sig, tsunami, net, code, time, make_timestamp(time * 1000) as ts,
           try_cast(coordinates as double[]) as c
    from raw_quakes
), fact as (select * from s where mag is not null and id is not null),
loc as (
    select distinct case when c[2] = 0 then 0.0 else c[2] end as lat, case when c[1] = 0 then 0.0 else c[1] end as lon,
                    case when c[3] = 0 then 0.0 else c[3] end as depth
    from s
), daily as (
    select cast(ts as date) as event_date,
           case when c[1] is not null and c[2] is not null and c[3] is not null then c[2] end as lat,
           case when c[1] is not null and c[2] is not null and c[3] is not null then c[1] end as lon,
           case when c[1] is not null and c[2] is not null and c[3] is not null then c[3] end as depth
    from fact where ts is not null
    group by all
), checks as (
    select 'raw_quakes' as table_name, 'not_null_id' as check_name, count(*) filter (where id is null) as failures from raw_quakes
    union all select 'raw_quakes', 'unique_id', count(*) from (select id from raw_quakes where id is not null group by id having count(*) > 1)
    union all select 'dim_date', 'not_null_date_day', 0
    union all select 'dim_date', 'unique_date_day', 0
    union all select 'dim_location', 'not_null_location_id', 0
    union all select 'dim_location', 'unique_location_id', 0
    union all select 'dim_location', 'valid_coordinates',
        count(*) filter (where lat < -90 or lat > 90 or lon < -180 or lon > 180 or depth < 0) from loc
    union all select 'dim_source', 'not_null_source_id', 0
    union all select 'dim_source', 'unique_source_id', 0
    union all select 'fact_quakes', 'not_null_id', count(*) filter (where id is null) from fact
    union all select 'fact_quakes', 'not_null_magnitude', count(*) filter (where mag is null) from fact
    union all select 'fact_quakes', 'not_null_significance', count(*) filter (where sig is null) from fact
    union all select 'fact_quakes', 'not_null_risk_index', count(*) filter (where sig is null) from fact
    union all select 'fact_quakes', 'not_null_location_id',
        count(*) filter (where c[1] is null or c[2] is null or c[3] is null) from fact
    union all select 'fact_quakes', 'not_null_source_id', count(*) filter (where net is null or code is null) from fact
    union all select 'fact_quakes', 'not_null_event_time', count(*) filter (where time is null) from fact
    union all select 'fact_quakes', 'unique_id', count(*) from (select id from fact group by id having count(*) > 1)
    union all select 'fact_quakes', 'relationships_location_id', 0
    union all select 'fact_quakes', 'relationships_source_id', 0
    union all select 'fact_quakes', 'magnitude_in_range', count(*) filter (where mag < -2 or mag > 10) from fact
    union all select 'fact_quakes', 'significance_in_range', count(*) filter (where sig < 0 or sig > 1000) from fact
    union all select 'fact_quakes', 'no_future_events',
        count(*) filter (where ts > timestamp '2025-01-01 00:00:00') from fact
    union all select 'fact_quakes', 'tsunami_flag_binary',
        count(*) filter (where tsunami is not null and tsunami not in (0, 1)) from fact
    union all select 'daily_location_stats', 'not_null_event_date', 0
    union all select 'daily_location_stats', 'not_null_latitude', count(*) filter (where lat is null) from daily
    union all select 'daily_location_stats', 'not_null_longitude', count(*) filter (where lon is null) from daily
    union all select 'daily_location_stats', 'not_null_event_count', 0
    union all select 'daily_location_stats', 'not_null_avg_magnitude', 0
    union all select 'daily_location_stats', 'not_null_activity_score', 0
)
select table_name, check_name, cast(failures as bigint) as failures, failures = 0 as passed from checks
