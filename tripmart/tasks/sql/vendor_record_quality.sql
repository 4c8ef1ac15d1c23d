-- Shares of faulty records per delivered taxi file and vendor, ranked by cleanliness.
with trips as (
    select 'yellow' as service, source_file, VendorID, tpep_pickup_datetime as pickup, tpep_dropoff_datetime as dropoff,
           coalesce(RatecodeID::text, store_and_fwd_flag, passenger_count::text, payment_type::text,
                    congestion_surcharge::text) is null as detailless
    from yellow_tripdata
    union all
    select 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
           coalesce(RatecodeID::text, store_and_fwd_flag, passenger_count::text, payment_type::text,
                    congestion_surcharge::text) is null
    from green_tripdata
), flagged as (
    select source_file, VendorID, detailless,
           VendorID is not null and count(*) over (partition by service, VendorID, pickup) > 1 as colliding,
           coalesce(dropoff < pickup, false) as is_reversed
    from trips
), shares as (
    select source_file, VendorID, count(*) as n_rows,
           avg(detailless::int) as detailless_share,
           avg(colliding::int) as colliding_share,
           avg(is_reversed::int) as reversed_share,
           avg((detailless or colliding or is_reversed)::int) as faulty_share
    from flagged
    group by source_file, VendorID
)
select *, rank() over (order by faulty_share) as cleanliness_rank
from shares
