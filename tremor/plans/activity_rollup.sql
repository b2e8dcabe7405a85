-- Fact events rolled up by network within month, month, year and overall.
with f as (
    select year(ts) as y, month(ts) as m, net, mag, sig
    from (select make_timestamp(time * 1000) as ts, net, mag, sig from raw_quakes
          where mag is not null and id is not null and time is not null)
)
select case grouping(y, m, net) when 0 then 'month_net' when 1 then 'month' when 3 then 'year' else 'all' end
           as level,
       cast(y as int) as year, cast(m as int) as month, net, count(*) as events, max(mag) as max_magnitude,
       cast(sum(sig) as bigint) as total_significance
from f group by rollup (y, m, net)
