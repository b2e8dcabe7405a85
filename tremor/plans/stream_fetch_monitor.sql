-- Per UTC hour of fetching: rows, broken rows, distinct ids and ids seen for the first time.
with s as (
    select id, properties is null as broken, timezone('UTC', fetched_at) as f from quake_snapshots
), g as (
    select date_trunc('hour', f) as window_start, count(*) as rows, count(*) filter (where broken) as broken,
           count(distinct id) as distinct_ids
    from s group by 1
), n as (
    select date_trunc('hour', min(f)) as window_start, id from s group by id
)
select g.window_start, g.rows, g.broken, g.distinct_ids, coalesce(c.new_ids, 0) as new_ids
from g left join (select window_start, count(*) as new_ids from n group by 1) c using (window_start)
