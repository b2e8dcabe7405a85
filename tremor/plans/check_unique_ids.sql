-- Ids seen more than once in the raw table with the snapshot ids appended.
select id, count(*) as occurrences
from (select id from raw_quakes union all select id from quake_snapshots)
where id is not null
group by id
having count(*) > 1
