-- Twenty sites with the highest total 2024 risk index within their radius.
with s as (select site_id, site_name, latitude as slat, longitude as slon, radius_km from sites
           where latitude is not null and longitude is not null and radius_km is not null),
e as (select id, mag, make_timestamp(time * 1000) as ts, c[2] as lat, c[1] as lon,
             cast(round(cast(mag as decimal(18, 6)) * sig * 0.001, 4) as decimal(30, 4)) as risk
      from (select id, mag, sig, time, try_cast(coordinates as double[]) as c from raw_quakes)
      where mag is not null and id is not null and time is not null
        and c[1] is not null and c[2] is not null and c[3] is not null),
p as (select s.site_id, e.*, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(s.slat) - radians(e.lat)) / 2), 2) + cos(radians(e.lat)) * cos(radians(s.slat)) * pow(sin((radians(s.slon) - radians(e.lon)) / 2), 2)))) as d,
             s.radius_km from s, e),
a as (select site_id, sum(risk) as risk, count(*) as events, max(mag) as max_magnitude from p
      where d <= radius_km and year(ts) = 2024 group by site_id),
r as (select s.site_id, s.site_name, cast(coalesce(a.risk, 0) as double) as total_risk,
             coalesce(a.events, 0) as events, a.max_magnitude from s left join a using (site_id))
select cast(row_number() over (order by total_risk desc, site_id asc) as int) as position, *
from r order by total_risk desc, site_id asc limit 20
