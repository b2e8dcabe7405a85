-- Rows read and rejected, and per id whether the last-fetched row inserts, changes or repeats the stored row.
with p as (select * from quake_snapshots where properties is not null),
a as (
    select id, arg_max(struct_pack(pr := properties, g := geometry), struct_pack(f := fetched_at, i := fetch_id)) as w
    from p group by id
),
a2 as (select id, w.pr as pr, w.g as g from a),
j as (
    select a.id, r.id as rid, (a.pr.mag is not distinct from r.mag and a.pr.place is not distinct from r.place and a.pr.time is not distinct from r.time and a.pr.updated is not distinct from r.updated and a.pr.tz is not distinct from r.tz and a.pr.url is not distinct from r.url and a.pr.detail is not distinct from r.detail and a.pr.felt is not distinct from r.felt and a.pr.cdi is not distinct from r.cdi and a.pr.mmi is not distinct from r.mmi and a.pr.alert is not distinct from r.alert and a.pr.status is not distinct from r.status and a.pr.tsunami is not distinct from r.tsunami and a.pr.sig is not distinct from r.sig and a.pr.net is not distinct from r.net and a.pr.code is not distinct from r.code and a.pr.ids is not distinct from r.ids and a.pr.sources is not distinct from r.sources and a.pr.types is not distinct from r.types and a.pr.nst is not distinct from r.nst and a.pr.dmin is not distinct from r.dmin and a.pr.rms is not distinct from r.rms and a.pr.gap is not distinct from r.gap and a.pr.magType is not distinct from r.magtype and a.pr.type is not distinct from r.type and a.pr.title is not distinct from r.title and coalesce(a.g.coordinates, []::double[]) is not distinct from try_cast(r.coordinates as double[]) and r.inserted_at is null) as same
    from a2 a left join raw_quakes r on a.id = r.id
)
select (select count(*) from quake_snapshots) as rows_read,
       (select count(*) from quake_snapshots where properties is null) as rows_rejected,
       count(*) as distinct_ids, count(*) filter (where rid is null) as inserted,
       count(*) filter (where rid is not null and not same) as updated,
       count(*) filter (where rid is not null and same) as unchanged
from j
