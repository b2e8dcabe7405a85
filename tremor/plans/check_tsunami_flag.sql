-- Fact events whose tsunami flag is neither 0 nor 1.
select id, tsunami as tsunami_caused
from raw_quakes
where mag is not null and id is not null and tsunami is not null and tsunami not in (0, 1)
