-- Snapshot rows with properties bound to the 29 raw columns.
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
from quake_snapshots where properties is not null
