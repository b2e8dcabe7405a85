-- The raw table after ingesting the usable features: newest version per id (minimum magnitude applied) overwrites.
with p as (
    select page_id, catalog, timezone('UTC', window_start) as window_start, timezone('UTC', requested_at) as requested_at,
           min_magnitude, http_status, body,
           case when http_status <> 200 then 'http_error'
                when not json_valid(body) then 'malformed_json'
                when json_type(body) <> 'OBJECT' then 'missing_features'
                when coalesce(json_type(json_extract(body, '$.features')), 'NULL') <> 'ARRAY' then 'missing_features'
                else 'ok' end as page_status
    from feed_pages
),
f0 as (
    select p.page_id, p.requested_at, p.min_magnitude, u.position, u.j
    from p, (select page_id, unnest(generate_series(0, cast(json_array_length(json_extract(body, '$.features')) as bigint) - 1)) as position,
                    unnest(json_extract(body, '$.features[*]')) as j
             from p where page_status = 'ok') u
    where u.page_id = p.page_id
), ft as (
    select page_id, requested_at, min_magnitude, position, json_extract_string(j, '$.id') as id,
           coalesce(json_type(json_extract(j, '$.properties')) = 'OBJECT', false) as has_properties,
           try_cast(json_extract_string(j, '$.properties.mag') as double) as mag,
           json_extract_string(j, '$.properties.place') as place,
           try_cast(json_extract_string(j, '$.properties.time') as bigint) as time,
           try_cast(json_extract_string(j, '$.properties.updated') as bigint) as updated,
           try_cast(json_extract_string(j, '$.properties.tz') as double) as tz,
           json_extract_string(j, '$.properties.url') as url,
           json_extract_string(j, '$.properties.detail') as detail,
           try_cast(json_extract_string(j, '$.properties.felt') as double) as felt,
           try_cast(json_extract_string(j, '$.properties.cdi') as double) as cdi,
           try_cast(json_extract_string(j, '$.properties.mmi') as double) as mmi,
           json_extract_string(j, '$.properties.alert') as alert,
           json_extract_string(j, '$.properties.status') as status,
           try_cast(json_extract_string(j, '$.properties.tsunami') as int) as tsunami,
           try_cast(json_extract_string(j, '$.properties.sig') as int) as sig,
           json_extract_string(j, '$.properties.net') as net,
           json_extract_string(j, '$.properties.code') as code,
           json_extract_string(j, '$.properties.ids') as ids,
           json_extract_string(j, '$.properties.sources') as sources,
           json_extract_string(j, '$.properties.types') as types,
           try_cast(json_extract_string(j, '$.properties.nst') as double) as nst,
           try_cast(json_extract_string(j, '$.properties.dmin') as double) as dmin,
           try_cast(json_extract_string(j, '$.properties.rms') as double) as rms,
           try_cast(json_extract_string(j, '$.properties.gap') as double) as gap,
           json_extract_string(j, '$.properties.magType') as magtype,
           json_extract_string(j, '$.properties.type') as type,
           json_extract_string(j, '$.properties.title') as title,
           coalesce(cast(to_json(try_cast(json_extract(j, '$.geometry.coordinates') as double[])) as varchar), '[]')
               as coordinates
    from f0
), win as (
    select * from ft
    where id is not null and has_properties and (min_magnitude is null or (mag is not null and mag >= min_magnitude))
    qualify row_number() over (partition by id order by updated desc nulls last, requested_at desc, page_id desc,
                                                      position desc) = 1
)
select * from raw_quakes where id not in (select id from win)
union all
select id, mag, place, time, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, net, code, ids, sources, types, nst, dmin, rms, gap, magtype, type, title, coordinates,
       cast(null as timestamp) as inserted_at
from win
