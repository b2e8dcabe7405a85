-- Every site with every event, by the intensity formula.
WITH ev AS (
  SELECT mag, try_cast(json_extract_string(coordinates, '$[0]') AS DOUBLE) AS lon,
         try_cast(json_extract_string(coordinates, '$[1]') AS DOUBLE) AS lat,
         make_timestamp(time * 1000) AS event_time
  FROM raw_quakes WHERE mag BETWEEN -2 AND 10
), felt AS (
  SELECT site_id, event_time,
         1.68 * mag - 3.29 - 0.0206 * 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(lat - latitude) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS intensity
  FROM sites, ev
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT s.site_id, CAST(l.level AS INTEGER) AS level, count(f.site_id) AS events, max(f.event_time) AS last_event_time
FROM (SELECT site_id FROM sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) s
CROSS JOIN range(2, 11) AS l(level)
LEFT JOIN (SELECT * FROM felt WHERE intensity >= 2) f ON f.site_id = s.site_id AND f.intensity >= l.level
GROUP BY ALL
