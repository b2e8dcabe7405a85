-- Newest version of each event in the snapshot stream.
with s as (select * from quake_snapshots where properties is not null)
select id,
       first(properties.updated order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as updated,
       timezone('UTC', min(fetched_at)) as first_fetched_at, timezone('UTC', max(fetched_at)) as last_fetched_at,
       count(distinct properties.updated) as versions,
       first(properties.mag order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as mag,
       first(properties.status order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as status,
       first(properties.time order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as time,
       first(properties.net order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as net,
       first(properties.code order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as code,
       first(geometry.coordinates[2] order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as latitude,
       first(geometry.coordinates[1] order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as longitude,
       first(geometry.coordinates[3] order by properties.updated desc nulls last, fetched_at desc, fetch_id desc) as depth
from s group by id
