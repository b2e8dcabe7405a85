-- Staging: typed times and coordinates split from the JSON text (lenient parse).
select id, title, mag, place,
       make_timestamp(time * 1000) as event_time,
       make_timestamp(updated * 1000) as updated_time,
       tsunami, sig, net, code, magtype, type, status,
       try_cast(coordinates as double[])[1] as longitude,
       try_cast(coordinates as double[])[2] as latitude,
       try_cast(coordinates as double[])[3] as depth,
       inserted_at
from raw_quakes
