-- Events within each site's radius (haversine, 6371 km sphere).
with s as (select site_id, latitude as slat, longitude as slon, radius_km from sites
           where latitude is not null and longitude is not null and radius_km is not null),
e as (select id, mag, c[2] as lat, c[1] as lon
      from (select id, mag, try_cast(coordinates as double[]) as c from raw_quakes)
      where mag is not null and c[2] between -90 and 90 and c[1] between -180 and 180),
p as (select s.site_id, e.id, e.mag, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(s.slat) - radians(e.lat)) / 2), 2) + cos(radians(e.lat)) * cos(radians(s.slat)) * pow(sin((radians(s.slon) - radians(e.lon)) / 2), 2)))) as d,
             s.radius_km from s, e)
select s.site_id, count(p.id) as events, max(p.mag) as max_magnitude, avg(p.mag) as mean_magnitude,
       min(p.d) as min_distance_km, first(p.id order by p.mag desc, p.id asc) as strongest_id
from s left join (select * from p where d <= radius_km) p using (site_id)
group by s.site_id
