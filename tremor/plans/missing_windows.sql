-- Every expected (catalog, hour) without a successful request, with attempts and the last status.
with p as (
    select page_id, catalog, timezone('UTC', window_start) as window_start, timezone('UTC', requested_at) as requested_at,
           min_magnitude, http_status, body,
           case when http_status <> 200 then 'http_error'
                when not json_valid(body) then 'malformed_json'
                when json_type(body) <> 'OBJECT' then 'missing_features'
                when coalesce(json_type(json_extract(body, '$.features')), 'NULL') <> 'ARRAY' then 'missing_features'
                else 'ok' end as page_status
    from feed_pages
),
w as (
    select catalog, window_start, count(*) as attempts, count(*) filter (where page_status = 'ok') as ok,
           first(http_status order by requested_at desc, page_id desc) as last_status
    from p group by all
),
span as (select date_trunc('hour', min(window_start)) as lo, date_trunc('hour', max(window_start)) as hi from p),
e as (
    select c.catalog, unnest(generate_series(span.lo, span.hi, interval 1 hour)) as window_start
    from (select distinct catalog from p) c, span
)
select e.catalog, e.window_start, coalesce(w.attempts, 0) as attempts, w.last_status
from e left join w using (catalog, window_start)
where coalesce(w.ok, 0) = 0
