-- The 1,000 most recent events of magnitude 1.0 or more.
select cast(row_number() over (order by time desc, id asc) as int) as position, id, time, mag, place, net, code
from raw_quakes where mag >= 1.0 and time is not null
order by time desc, id asc limit 1000
