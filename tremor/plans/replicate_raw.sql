-- The replica holds exactly the raw rows.
select * from raw_quakes
