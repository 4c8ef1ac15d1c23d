-- Staged yellow trips: one row per vendor and pickup time, keyed, cast and decoded.
with
stg_yellow as (
    select
        md5(coalesce(cast(VendorID as varchar), '') || '-'
            || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00', '')) as tripid,
        cast(VendorID as bigint) as vendorid,
        cast(RatecodeID as bigint) as ratecodeid,
        cast(PULocationID as bigint) as pickup_locationid,
        cast(DOLocationID as bigint) as dropoff_locationid,
        tpep_pickup_datetime as pickup_datetime,
        tpep_dropoff_datetime as dropoff_datetime,
        store_and_fwd_flag,
        cast(passenger_count as bigint) as passenger_count,
        cast(trip_distance as decimal(38,9)) as trip_distance,
        cast(1 as bigint) as trip_type,
        cast(fare_amount as decimal(38,9)) as fare_amount,
        cast(extra as decimal(38,9)) as extra,
        cast(mta_tax as decimal(38,9)) as mta_tax,
        cast(tip_amount as decimal(38,9)) as tip_amount,
        cast(tolls_amount as decimal(38,9)) as tolls_amount,
        cast(improvement_surcharge as decimal(38,9)) as improvement_surcharge,
        cast(total_amount as decimal(38,9)) as total_amount,
        cast(payment_type as bigint) as payment_type,
        case payment_type
            when 1 then 'Credit card' when 2 then 'Cash' when 3 then 'No charge'
            when 4 then 'Dispute' when 5 then 'Unknown' when 6 then 'Voided trip'
        end as payment_type_description,
        cast(congestion_surcharge as decimal(38,9)) as congestion_surcharge
    from (
        select *, row_number() over (
            partition by VendorID, tpep_pickup_datetime
            order by tpep_dropoff_datetime asc nulls last, PULocationID asc nulls last, DOLocationID asc nulls last, total_amount asc nulls last, passenger_count asc nulls last, trip_distance asc nulls last, payment_type asc nulls last, fare_amount asc nulls last, extra asc nulls last, tip_amount asc nulls last, tolls_amount asc nulls last, congestion_surcharge asc nulls last, RatecodeID asc nulls last, improvement_surcharge asc nulls last, mta_tax asc nulls last, source_file asc nulls last, store_and_fwd_flag asc nulls last) as rn
        from yellow_tripdata
        where VendorID is not null
    ) ranked
    where rn = 1
)
select * from stg_yellow
