-- Fact events later than 2025-01-01 00:00:00 UTC.
select id, make_timestamp(time * 1000) as event_time
from raw_quakes
where mag is not null and id is not null
  and make_timestamp(time * 1000) > timestamp '2025-01-01 00:00:00'
