-- Features fetched window by window: the same rows as parsing every usable page.
with p as (
    select page_id, catalog, timezone('UTC', window_start) as window_start, timezone('UTC', requested_at) as requested_at,
           min_magnitude, http_status, body,
           case when http_status <> 200 then 'http_error'
                when not json_valid(body) then 'malformed_json'
                when json_type(body) <> 'OBJECT' then 'missing_features'
                when coalesce(json_type(json_extract(body, '$.features')), 'NULL') <> 'ARRAY' then 'missing_features'
                else 'ok' end as page_status
    from feed_pages
), f as (
    select p.page_id, p.requested_at, p.window_start, p.min_magnitude, u.position, u.j
    from p, (select page_id, unnest(generate_series(0, cast(json_array_length(json_extract(body, '$.features')) as bigint) - 1)) as position,
                    unnest(json_extract(body, '$.features[*]')) as j
             from p where page_status = 'ok') u
    where u.page_id = p.page_id
), ft as (
    select page_id, requested_at, window_start, min_magnitude, cast(position as int) as position,
           json_extract_string(j, '$.id') as id,
           coalesce(json_type(json_extract(j, '$.properties')) = 'OBJECT', false) as has_properties,
           try_cast(json_extract_string(j, '$.properties.mag') as double) as mag,
           try_cast(json_extract_string(j, '$.properties.time') as bigint) as time,
           try_cast(json_extract_string(j, '$.properties.updated') as bigint) as updated,
           json_extract_string(j, '$.properties.net') as net,
           json_extract_string(j, '$.properties.code') as code,
           json_extract_string(j, '$.properties.magType') as mag_type,
           try_cast(json_extract(j, '$.geometry.coordinates') as double[]) as coordinates
    from f
)
select page_id, position, id, has_properties, mag, time, updated, net, code, mag_type, coordinates from ft
