-- Hours from origin to first reviewed version, per network and month of origin.
with s as (
    select id, fetched_at, fetch_id, properties.updated as u, properties.time as t, properties.net as net,
           properties.status as st
    from quake_snapshots where properties is not null
), p as (
    select id, first(t order by u desc nulls last, fetched_at desc, fetch_id desc) as origin,
           first(net order by u desc nulls last, fetched_at desc, fetch_id desc) as net,
           min(u) filter (where st = 'reviewed') as fr
    from s group by id
), e as (
    select net, cast(date_trunc('month', make_timestamp(origin * 1000)) as date) as month,
           case when fr is not null and fr >= origin then (fr - origin) / 3.6e6 end as hours
    from p where origin is not null
), r as (
    select *, row_number() over (partition by net, month order by hours) as rn,
           count(hours) over (partition by net, month) as nr
    from e
)
select net, month, count(*) as events, count(hours) as reviewed,
       max(hours) filter (where hours is not null and rn = ceil(nr * 0.5)) as median_hours,
       max(hours) as max_hours
from r group by net, month
