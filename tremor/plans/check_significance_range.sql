-- Fact events with significance outside [0, 1000].
select id, sig as significance
from raw_quakes
where mag is not null and id is not null and (sig < 0 or sig > 1000)
