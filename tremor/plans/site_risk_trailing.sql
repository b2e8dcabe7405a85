-- Trailing 30-day risk index sum near each site, per day of 2024.
with s as (select site_id, site_name, latitude as slat, longitude as slon, radius_km from sites
           where latitude is not null and longitude is not null and radius_km is not null),
e as (select id, mag, make_timestamp(time * 1000) as ts, c[2] as lat, c[1] as lon,
             cast(round(cast(mag as decimal(18, 6)) * sig * 0.001, 4) as decimal(30, 4)) as risk
      from (select id, mag, sig, time, try_cast(coordinates as double[]) as c from raw_quakes)
      where mag is not null and id is not null and time is not null
        and c[1] is not null and c[2] is not null and c[3] is not null),
p as (select s.site_id, e.*, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(s.slat) - radians(e.lat)) / 2), 2) + cos(radians(e.lat)) * cos(radians(s.slat)) * pow(sin((radians(s.slon) - radians(e.lon)) / 2), 2)))) as d,
             s.radius_km from s, e),
daily as (select site_id, cast(ts as date) as event_day, count(*) as n, sum(risk) as risk, max(mag) as mx
          from p where d <= radius_km group by all),
spread as (select site_id, cast(unnest(generate_series(event_day, event_day + 29, interval 1 day)) as date) as day,
                  n, risk, mx from daily)
select site_id, day, cast(sum(n) as bigint) as events_30d, cast(sum(risk) as double) as risk_30d,
       max(mx) as max_magnitude_30d
from spread where day between date '2024-01-01' and date '2024-12-31' group by all
