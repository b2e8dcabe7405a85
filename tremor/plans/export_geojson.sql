-- The raw rows as read back from the export: coordinates as numbers, no geometry for empty ones.
select id, mag, time, updated, net, code, magtype,
       case when len(try_cast(coordinates as double[])) > 0 then try_cast(coordinates as double[]) end as coordinates
from raw_quakes
