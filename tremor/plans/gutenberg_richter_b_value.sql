-- Aki-Utsu b-value per five-degree cell above completeness 1.5 (bin width 0.1), cells with 50+ events.
with e as (
    select mag, c[2] as lat, c[1] as lon
    from (select mag, type, try_cast(coordinates as double[]) as c from raw_quakes)
    where lower(trim(type)) = 'earthquake' and mag between -2 and 10
      and c[2] between -90 and 90 and c[1] between -180 and 180
), g as (
    select cast(5 * floor(lat / 5) as int) as cell_lat, cast(5 * floor(lon / 5) as int) as cell_lon,
           count(*) as n_events, avg(mag) as mean_magnitude
    from e where mag >= 1.5 group by all
)
select cell_lat, cell_lon, n_events, mean_magnitude,
       case when mean_magnitude - 1.45 > 0 then log10(exp(1)) / (mean_magnitude - 1.45) end as b_value
from g where n_events >= 50
