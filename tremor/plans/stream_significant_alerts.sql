-- First snapshot (by fetch time, then fetch id) reporting each event at magnitude 4.5 or more.
with h as (
    select id, fetched_at, fetch_id, properties.mag as mag, properties.place as place,
           properties.status as status, properties.sig as sig
    from quake_snapshots where properties is not null and properties.mag >= 4.5
)
select id, timezone('UTC', first(fetched_at order by fetched_at, fetch_id)) as alert_fetched_at,
       first(mag order by fetched_at, fetch_id) as mag, first(place order by fetched_at, fetch_id) as place,
       first(status order by fetched_at, fetch_id) as status, first(sig order by fetched_at, fetch_id) as sig
from h group by id
