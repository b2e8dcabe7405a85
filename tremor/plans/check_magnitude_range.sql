-- Fact events with magnitude outside [-2, 10].
select id, mag as magnitude
from raw_quakes
where mag is not null and id is not null and (mag < -2 or mag > 10)
