-- Ids with whole-row repeats or with rows older than a version fetched strictly earlier.
with whole as (
    select id, count(*) as c from quake_snapshots group by fetch_id, fetched_at, id, properties, geometry
), rep as (select id, sum(c) as rows, sum(c - 1) as exact_repeats from whole group by id),
v as (
    select id, fetched_at, max(properties.updated) as mu from quake_snapshots
    where properties is not null group by id, fetched_at
), pm as (
    select id, fetched_at,
           max(mu) over (partition by id order by fetched_at rows between unbounded preceding and 1 preceding) as prev
    from v
), st as (
    select s.id, count(*) filter (where s.properties.updated < pm.prev) as stale_fetches
    from quake_snapshots s join pm on s.id = pm.id and s.fetched_at = pm.fetched_at
    where s.properties is not null group by s.id
)
select rep.id, cast(rep.rows as bigint) as rows, cast(rep.exact_repeats as bigint) as exact_repeats,
       coalesce(st.stale_fetches, 0) as stale_fetches
from rep left join st using (id)
where rep.exact_repeats > 0 or coalesce(st.stale_fetches, 0) > 0
