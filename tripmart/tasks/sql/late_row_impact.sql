-- Trips and revenue per service and pickup month delivered in later files.
with trips as (
    select 'green' as service, source_file, lpep_pickup_datetime as pickup, total_amount from green_tripdata
    union all select 'yellow', source_file, tpep_pickup_datetime, total_amount from yellow_tripdata
),
marked as (
    select service, date_trunc('month', pickup) as pickup_month, total_amount,
        make_timestamp(cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer), cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer), 1, 0, 0, 0) > date_trunc('month', pickup) as late
    from trips
)
select service, pickup_month, count(*) as n_trips, count(*) filter (where late) as n_late,
    sum(total_amount) as total_amount, coalesce(sum(total_amount) filter (where late), 0.0) as late_total_amount
from marked group by 1, 2
