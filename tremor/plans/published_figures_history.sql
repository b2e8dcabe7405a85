-- Figures of each month of 2024 at the start of the six months after it, from the rows fetched before.
with publications as (
    select cast(make_date(2024, m, 1) as date) as event_month,
           cast(make_date(2024, m, 1) + to_months(cast(k as integer)) as date) as published
    from range(1, 13) months(m), range(1, 7) later(k)
),
known as (
    select published, id, properties
    from (select distinct published from publications) join quake_snapshots on fetched_at < published
    where properties is not null
    qualify row_number() over (partition by published, id order by fetched_at desc, fetch_id desc) = 1
),
counted as (
    select k.published, k.id, event_month, properties.mag as mag, lower(trim(properties.status)) as status
    from known k join publications p
      on p.published = k.published and p.event_month = date_trunc('month', epoch_ms(properties.time))
    where properties.mag between -2 and 10 and lower(trim(properties.status)) is distinct from 'deleted'
),
compared as (
    select coalesce(new.event_month, old.event_month) as event_month,
           coalesce(new.published, old.next_published) as published, new.mag, new.status,
           new.id is not null as present, old.id is not null as was_present
    from counted new full join (select *, cast(published + interval 1 month as date) as next_published from counted) old
      on new.id = old.id and new.event_month = old.event_month and new.published = old.next_published
)
select p.event_month, p.published,
       count(*) filter (present) as events,
       count(*) filter (status = 'reviewed') as reviewed,
       avg(mag) as mean_magnitude,
       max(mag) as max_magnitude,
       count(*) filter (present and not was_present) as added,
       count(*) filter (was_present and not present) as removed
from publications p left join compared c on c.event_month = p.event_month and c.published = p.published
group by p.event_month, p.published
