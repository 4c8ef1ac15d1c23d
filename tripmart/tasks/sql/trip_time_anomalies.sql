-- Per delivered file: reversed, over-a-day and dropoff-less trips.
with trips as (
    select source_file, tpep_pickup_datetime as pickup, tpep_dropoff_datetime as dropoff from yellow_tripdata
    union all select source_file, lpep_pickup_datetime, lpep_dropoff_datetime from green_tripdata
    union all select source_file, pickup_datetime, dropOff_datetime from fhv_tripdata
)
select source_file, count(*) as n_rows,
    count(*) filter (where dropoff < pickup) as n_reversed,
    count(*) filter (where dropoff > pickup + interval 1 day) as n_over_day,
    count(*) filter (where dropoff is null) as n_no_dropoff
from trips group by source_file
