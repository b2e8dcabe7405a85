-- Events per one-degree cell, ranked by count.
with e as (
    select mag, c[2] as lat, c[1] as lon
    from (select mag, try_cast(coordinates as double[]) as c from raw_quakes)
    where mag is not null and c[2] between -90 and 90 and c[1] between -180 and 180
), g as (
    select cast(floor(lat) as int) as cell_lat, cast(floor(lon) as int) as cell_lon,
           count(*) as events, max(mag) as max_magnitude, avg(mag) as mean_magnitude
    from e group by all
)
select *, cast(rank() over (order by events desc) as int) as hit_rank from g
