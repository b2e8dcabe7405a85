-- After removing network kb from the source dimension, its fact rows lose their source.
select id, 'source_id' as key_name
from raw_quakes
where mag is not null and id is not null and net = 'kb' and code is not null
