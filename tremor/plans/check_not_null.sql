-- One row per fact row and not-null column that is NULL.
with f as (
    select id, sig, net, code, time, try_cast(coordinates as double[]) as c
    from raw_quakes where mag is not null and id is not null
)
select id, 'significance' as column_name from f where sig is null
union all select id, 'risk_index' from f where sig is null
union all select id, 'location_id' from f where c[1] is null or c[2] is null or c[3] is null
union all select id, 'source_id' from f where net is null or code is null
union all select id, 'event_time' from f where time is null
