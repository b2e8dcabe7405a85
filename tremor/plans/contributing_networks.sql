-- Events each network contributed to (source lists) or authored (net).
with items as (
    select list_distinct(list_filter(list_transform(string_split(sources, ','), lambda x: lower(trim(x))),
                                     lambda x: x <> '')) as l
    from raw_quakes where sources is not null
), c as (select unnest(l) as network, case when len(l) > 1 then 1 else 0 end as shared from items),
a as (select lower(trim(net)) as network from raw_quakes where net is not null)
select network, cast(sum(contributed) as bigint) as contributed, cast(sum(authored) as bigint) as authored,
       cast(sum(shared) as bigint) as shared
from (select network, 1 as contributed, 0 as authored, shared from c
      union all select network, 0, 1, 0 from a)
group by network
