-- Seismic energy per five-degree cell and UTC month, with the equivalent single magnitude.
with e as (
    select mag, c[2] as lat, c[1] as lon, make_timestamp(time * 1000) as ts
    from (select mag, time, try_cast(coordinates as double[]) as c from raw_quakes)
    where time is not null and mag between -2 and 10
      and c[2] between -90 and 90 and c[1] between -180 and 180
)
select cast(5 * floor(lat / 5) as int) as cell_lat, cast(5 * floor(lon / 5) as int) as cell_lon,
       cast(date_trunc('month', ts) as date) as month, count(*) as events,
       sum(pow(10, 1.5 * mag + 4.8)) as energy_joules,
       (log10(sum(pow(10, 1.5 * mag + 4.8))) - 4.8) / 1.5 as equivalent_magnitude,
       max(mag) as max_magnitude
from e group by all
