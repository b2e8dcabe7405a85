-- Solution quality per network.
select net, count(*) as events, avg(nst) as mean_nst, avg(gap) as mean_gap, avg(rms) as mean_rms,
       avg(dmin) as mean_dmin, count(*) filter (where gap > 180) as wide_gap,
       count(*) filter (where nst < 4) as few_stations, count(*) filter (where gap is null) as missing_gap
from raw_quakes group by net
