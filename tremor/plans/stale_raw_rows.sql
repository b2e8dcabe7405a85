-- Raw rows older than the newest version delivered by the feed.
with v as (
    select distinct id, properties.updated as u from quake_snapshots
    where properties is not null and properties.updated is not null
), j as (select r.id, r.updated as raw_updated, v.u from raw_quakes r join v using (id))
select id, raw_updated, max(u) as newest_updated,
       count(*) filter (where raw_updated is null or u > raw_updated) as versions_behind
from j group by id, raw_updated
having raw_updated is null or raw_updated < max(u)
