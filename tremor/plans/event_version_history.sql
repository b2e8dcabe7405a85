-- One row per (id, updated): content of the earliest fetch of that version and its validity interval.
with s as (
    select id, properties.updated as u, fetched_at, fetch_id, properties.mag as mag,
           properties.status as status, geometry.coordinates as c
    from quake_snapshots where properties is not null and properties.updated is not null
), v as (
    select id, u, timezone('UTC', min(fetched_at)) as first_seen,
           first(mag order by fetched_at, fetch_id) as mag, first(status order by fetched_at, fetch_id) as status,
           first(c[2] order by fetched_at, fetch_id) as latitude, first(c[1] order by fetched_at, fetch_id) as longitude,
           first(c[3] order by fetched_at, fetch_id) as depth
    from s group by id, u
)
select id, u as updated, make_timestamp(u * 1000) as valid_from,
       lead(make_timestamp(u * 1000)) over (partition by id order by u) as valid_to,
       lead(u) over (partition by id order by u) is null as is_current,
       cast(row_number() over (partition by id order by u) as int) as version_number,
       mag, status, latitude, longitude, depth, first_seen
from v
