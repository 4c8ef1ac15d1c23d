-- Per delivered file: pickups outside the file's month and the pickup range.
with pickups as (
    select source_file, tpep_pickup_datetime as pickup from yellow_tripdata
    union all select source_file, lpep_pickup_datetime from green_tripdata
    union all select source_file, pickup_datetime from fhv_tripdata
),
bounded as (
    select *, make_timestamp(cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as bigint),
                             cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as bigint), 1, 0, 0, 0) as month_start
    from pickups
)
select source_file, count(*) as n_rows,
    count(*) filter (where pickup < month_start) as n_before_month,
    count(*) filter (where pickup >= month_start + interval 1 month) as n_after_month,
    min(pickup) as min_pickup, max(pickup) as max_pickup
from bounded group by source_file
