-- Share of events listing each product type, per integer magnitude band.
with r as (
    select case when mag between -2 and 10 then cast(floor(mag) as int) end as band,
           list_distinct(list_filter(list_transform(string_split(types, ','), lambda x: trim(x)), lambda x: x <> '')) as l
    from raw_quakes where types is not null
), t as (select band, count(*) as n from r group by band),
p as (select band, unnest(l) as product_type from r)
select p.band, p.product_type, count(*) as events, count(*) / max(t.n) as share
from p join t on p.band is not distinct from t.band
group by p.band, p.product_type
