-- One-degree cells holding more than 1% of the located snapshot rows, with their exact counts.
with l as (
    select cast(floor(geometry.coordinates[2]) as int) as cell_lat, cast(floor(geometry.coordinates[1]) as int) as cell_lon
    from quake_snapshots
    where len(geometry.coordinates) >= 2 and geometry.coordinates[2] between -90 and 90
      and geometry.coordinates[1] between -180 and 180
), g as (select cell_lat, cell_lon, count(*) as rows_estimate from l group by all)
select cell_lat, cell_lon, rows_estimate, rows_estimate / (select count(*) from l) as share
from g where rows_estimate > 0.01 * (select count(*) from l)
