-- Most populated 0.1 magnitude bin per five-degree cell with 50+ earthquakes.
with e as (
    select mag, c[2] as lat, c[1] as lon
    from (select mag, type, try_cast(coordinates as double[]) as c from raw_quakes)
    where lower(trim(type)) = 'earthquake' and mag between -2 and 10
      and c[2] between -90 and 90 and c[1] between -180 and 180
), g as (
    select cast(5 * floor(lat / 5) as int) as cell_lat, cast(5 * floor(lon / 5) as int) as cell_lon,
           cast(floor(cast(mag as decimal(30, 12)) * 10) as bigint) as bin, count(*) as c
    from e group by all
), t as (
    select cell_lat, cell_lon, sum(c) as n_events, first(bin order by c desc, bin asc) as mc_bin,
           max(c) as mc_events
    from g group by all
)
select t.cell_lat, t.cell_lon, t.n_events, cast(t.mc_bin as double) / 10 as mc, t.mc_events,
       cast(sum(g.c) as bigint) as above_mc
from t join g on g.cell_lat = t.cell_lat and g.cell_lon = t.cell_lon and g.bin >= t.mc_bin
where t.n_events >= 50
group by t.cell_lat, t.cell_lon, t.n_events, t.mc_bin, t.mc_events
