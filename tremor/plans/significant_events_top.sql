-- Ten most significant events of each UTC month.
with m as (
    select cast(date_trunc('month', make_timestamp(time * 1000)) as date) as month, id, sig, mag, place, status
    from raw_quakes where sig is not null and time is not null
), r as (
    select *, row_number() over (partition by month order by sig desc, mag desc nulls last, id asc) as position
    from m
)
select month, cast(position as int) as position, id, sig, mag, place, status from r where position <= 10
