-- Ingest the usable features (newest per id, minimum magnitude applied) into the raw table, then daily statistics.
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
           try_cast(json_extract_string(j, '$.properties.time') as bigint) as time,
           try_cast(json_extract_string(j, '$.properties.updated') as bigint) as updated,
           try_cast(json_extract_string(j, '$.properties.sig') as int) as sig,
           try_cast(json_extract_string(j, '$.properties.tsunami') as int) as tsunami,
           try_cast(json_extract(j, '$.geometry.coordinates') as double[]) as c
    from f0
), win as (
    select id,
           first(struct_pack(mag := mag, time := time, sig := sig, tsunami := tsunami, c := c)
                 order by updated desc nulls last, requested_at desc, page_id desc, position desc) as w
    from ft
    where id is not null and has_properties and (min_magnitude is null or (mag is not null and mag >= min_magnitude))
    group by id
), state as (
    select id, mag, sig, tsunami, time, try_cast(coordinates as double[]) as c from raw_quakes
    where id not in (select id from win)
    union all
    select id, w.mag, w.sig, w.tsunami, w.time, w.c from win
), f as (
    select id, mag, sig, tsunami, ts,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[2] = 0 then 0.0 else c[2] end) end as latitude,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[1] = 0 then 0.0 else c[1] end) end as longitude,
           case when c[1] is not null and c[2] is not null and c[3] is not null
                then (case when c[3] = 0 then 0.0 else c[3] end) end as depth
    from (select id, mag, sig, tsunami, make_timestamp(time * 1000) as ts, c from state
          where mag is not null and id is not null and time is not null)
), g as (
    select cast(ts as date) as event_date, latitude, longitude, depth, count(id) as event_count,
           sum(cast(mag as decimal(18, 6))) as s, max(mag) as max_magnitude, min(mag) as min_magnitude,
           cast(sum(sig) as bigint) as total_significance, cast(sum(tsunami) as bigint) as tsunami_events
    from f group by all
)
select event_date, latitude, longitude, depth, event_count,
       sign(s) * ((abs(cast(s * 1000000 as bigint)) * 2 + event_count * 1000) // (event_count * 2000))
           / 1000e0 as avg_magnitude,
       max_magnitude, min_magnitude, total_significance, tsunami_events,
       cast(rank() over (partition by event_date order by event_count desc) as int) as daily_location_rank,
       cast(round(s, 2) as double) as activity_score
from g
