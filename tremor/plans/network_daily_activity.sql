-- Events, magnitudes and review share per network and UTC day.
select net, cast(make_timestamp(time * 1000) as date) as event_date, count(*) as events,
       count(mag) as with_magnitude, avg(mag) as mean_magnitude,
       cast(count(*) filter (where status = 'reviewed') as double) / count(*) as reviewed_share,
       count(*) filter (where status = 'deleted') as deleted
from raw_quakes where time is not null group by all
