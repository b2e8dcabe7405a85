-- Magnitude change between first and newest version per network and magnitude type.
with s as (
    select id, properties.updated as u, fetched_at, fetch_id, properties.mag as mag,
           properties.net as net, properties.magType as magtype
    from quake_snapshots where properties is not null and properties.updated is not null
), v as (
    select id, u, first(mag order by fetched_at, fetch_id) as mag, first(net order by fetched_at, fetch_id) as net,
           first(magtype order by fetched_at, fetch_id) as magtype
    from s group by id, u
), p as (
    select id, count(*) as n, first(mag order by u asc) as first_mag, first(mag order by u desc) as new_mag,
           first(net order by u desc) as net, first(magtype order by u desc) as magtype
    from v group by id
)
select net, magtype, count(*) as events, count(*) filter (where new_mag <> first_mag) as changed,
       avg(new_mag - first_mag) as mean_change, avg(abs(new_mag - first_mag)) as mean_abs_change,
       max(abs(new_mag - first_mag)) as max_abs_change
from p where n >= 2 and first_mag is not null and new_mag is not null group by all
