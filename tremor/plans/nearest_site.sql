-- Nearest site to each event of magnitude 4 or more.
with s as (select site_id, latitude as slat, longitude as slon from sites
           where latitude is not null and longitude is not null),
e as (select id, c[2] as lat, c[1] as lon
      from (select id, mag, try_cast(coordinates as double[]) as c from raw_quakes)
      where mag >= 4.0 and c[2] between -90 and 90 and c[1] between -180 and 180),
p as (select e.id, s.site_id, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(s.slat) - radians(e.lat)) / 2), 2) + cos(radians(e.lat)) * cos(radians(s.slat)) * pow(sin((radians(s.slon) - radians(e.lon)) / 2), 2)))) as d from s, e),
b as (select id, min(d) as dmin from p group by id)
select p.id, min(p.site_id) as site_id, min(b.dmin) as distance_km
from p join b using (id) where p.d <= b.dmin * (1 + 1e-9) group by p.id
