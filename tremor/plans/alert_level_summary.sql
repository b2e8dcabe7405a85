-- Monthly events per alert level with felt reports and intensities.
select cast(date_trunc('month', make_timestamp(time * 1000)) as date) as month,
       case when alert is null or trim(alert) = '' then 'none' else lower(trim(alert)) end as alert_level,
       count(*) as events, coalesce(sum(felt), 0) as felt_reports, max(cdi) as max_cdi, max(mmi) as max_mmi,
       count(*) filter (where tsunami = 1) as tsunami_flagged
from raw_quakes where time is not null group by all
