-- Row count and column types per delivered green batch.
select source_file, count(*) as n_rows,
    'VendorID:bigint,lpep_pickup_datetime:timestamp_ntz,lpep_dropoff_datetime:timestamp_ntz,store_and_fwd_flag:string,RatecodeID:bigint,PULocationID:bigint,DOLocationID:bigint,passenger_count:bigint,trip_distance:double,fare_amount:double,extra:double,mta_tax:double,tip_amount:double,tolls_amount:double,ehail_fee:double,improvement_surcharge:double,total_amount:double,payment_type:bigint,trip_type:bigint,congestion_surcharge:double' as column_types
from green_tripdata group by source_file
