-- Failures of each check and event month before and after the last-fetched snapshot rows go into the raw table.
with rows as (
    select id, properties, geometry from quake_snapshots where properties is not null
    qualify row_number() over (partition by id order by fetched_at desc, fetch_id desc) = 1
), changed as (
    select * from raw_quakes where id not in (select id from rows)
    union all
    select id,
           properties.mag as mag,
           properties.place as place,
           properties.time as time,
           properties.updated as updated,
           properties.tz as tz,
           properties.url as url,
           properties.detail as detail,
           properties.felt as felt,
           properties.cdi as cdi,
           properties.mmi as mmi,
           properties.alert as alert,
           properties.status as status,
           properties.tsunami as tsunami,
           properties.sig as sig,
           properties.net as net,
           properties.code as code,
           properties.ids as ids,
           properties.sources as sources,
           properties.types as types,
           properties.nst as nst,
           properties.dmin as dmin,
           properties.rms as rms,
           properties.gap as gap,
           properties.magType as magtype,
           properties.type as type,
           properties.title as title,
           coalesce(cast(to_json(geometry.coordinates) as varchar), '[]') as coordinates,
           cast(null as timestamp) as inserted_at
    from rows
), staged as (
    select false as late, id, mag, sig, tsunami, time, try_cast(coordinates as double[]) as xyz from raw_quakes
    union all
    select true, id, mag, sig, tsunami, time, try_cast(coordinates as double[]) from changed
), failed as (
    select distinct late, id, make_timestamp(time * 1000) as event_time, unnest(list_filter([
        case when sig is null then 'not_null_significance' end,
        case when time is null then 'not_null_event_time' end,
        case when mag not between -2 and 10 then 'magnitude_in_range' end,
        case when sig not between 0 and 1000 then 'significance_in_range' end,
        case when tsunami not in (0, 1) then 'tsunami_flag_binary' end,
        case when make_timestamp(time * 1000) > timestamp '2025-01-01' then 'no_future_events' end,
        case when xyz[2] not between -90 and 90 or xyz[1] not between -180 and 180 or xyz[3] < 0 then 'valid_coordinates' end
    ], lambda name: name is not null)) as check_name
    from staged where mag is not null
), ids as (
    select check_name, cast(date_trunc('month', event_time) as date) as event_month, id,
           bool_or(not late) as before, bool_or(late) as after
    from failed group by all
)
select check_name, event_month,
       count(*) filter (before) as failures_before, count(*) filter (after) as failures_after,
       count(*) filter (after and not before) as added, count(*) filter (before and not after) as mended
from ids group by all
