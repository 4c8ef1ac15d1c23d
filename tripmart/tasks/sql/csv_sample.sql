-- Good lines among the first 100 data lines of each yellow file.
with
split as (
    select source_file, line_number,
        list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                       lambda f: replace(regexp_replace(f, '^"(.*)"$', '\1'), '""', '"')) as fields
    from trip_csv_lines
    where source_file like '%yellow_tripdata_%' and line_number <= 101
),
headers as (
    select source_file, list_transform(fields, lambda h: lower(trim(h))) as header from split where line_number = 1
),
data as (
    select s.source_file, s.line_number, s.fields, h.header
    from split s join headers h using (source_file)
    where s.line_number > 1
),
parsed as (
    select source_file, line_number,
        case when regexp_full_match(nullif(case when list_position(header, 'vendorid') > 0 then fields[list_position(header, 'vendorid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'vendorid') > 0 then fields[list_position(header, 'vendorid')] end, ''), '\.0+$', '') as bigint) end as VendorID,
        case when regexp_full_match(nullif(case when list_position(header, 'tpep_pickup_datetime') > 0 then fields[list_position(header, 'tpep_pickup_datetime')] end, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') then try_cast(nullif(case when list_position(header, 'tpep_pickup_datetime') > 0 then fields[list_position(header, 'tpep_pickup_datetime')] end, '') as timestamp) end as tpep_pickup_datetime,
        case when regexp_full_match(nullif(case when list_position(header, 'tpep_dropoff_datetime') > 0 then fields[list_position(header, 'tpep_dropoff_datetime')] end, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') then try_cast(nullif(case when list_position(header, 'tpep_dropoff_datetime') > 0 then fields[list_position(header, 'tpep_dropoff_datetime')] end, '') as timestamp) end as tpep_dropoff_datetime,
        case when regexp_full_match(nullif(case when list_position(header, 'passenger_count') > 0 then fields[list_position(header, 'passenger_count')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'passenger_count') > 0 then fields[list_position(header, 'passenger_count')] end, ''), '\.0+$', '') as bigint) end as passenger_count,
        case when regexp_full_match(nullif(case when list_position(header, 'trip_distance') > 0 then fields[list_position(header, 'trip_distance')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'trip_distance') > 0 then fields[list_position(header, 'trip_distance')] end, '') as double) end as trip_distance,
        case when regexp_full_match(nullif(case when list_position(header, 'ratecodeid') > 0 then fields[list_position(header, 'ratecodeid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'ratecodeid') > 0 then fields[list_position(header, 'ratecodeid')] end, ''), '\.0+$', '') as bigint) end as RatecodeID,
        nullif(case when list_position(header, 'store_and_fwd_flag') > 0 then fields[list_position(header, 'store_and_fwd_flag')] end, '') as store_and_fwd_flag,
        case when regexp_full_match(nullif(case when list_position(header, 'pulocationid') > 0 then fields[list_position(header, 'pulocationid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'pulocationid') > 0 then fields[list_position(header, 'pulocationid')] end, ''), '\.0+$', '') as bigint) end as PULocationID,
        case when regexp_full_match(nullif(case when list_position(header, 'dolocationid') > 0 then fields[list_position(header, 'dolocationid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'dolocationid') > 0 then fields[list_position(header, 'dolocationid')] end, ''), '\.0+$', '') as bigint) end as DOLocationID,
        case when regexp_full_match(nullif(case when list_position(header, 'payment_type') > 0 then fields[list_position(header, 'payment_type')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'payment_type') > 0 then fields[list_position(header, 'payment_type')] end, ''), '\.0+$', '') as bigint) end as payment_type,
        case when regexp_full_match(nullif(case when list_position(header, 'fare_amount') > 0 then fields[list_position(header, 'fare_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'fare_amount') > 0 then fields[list_position(header, 'fare_amount')] end, '') as double) end as fare_amount,
        case when regexp_full_match(nullif(case when list_position(header, 'extra') > 0 then fields[list_position(header, 'extra')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'extra') > 0 then fields[list_position(header, 'extra')] end, '') as double) end as extra,
        case when regexp_full_match(nullif(case when list_position(header, 'mta_tax') > 0 then fields[list_position(header, 'mta_tax')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'mta_tax') > 0 then fields[list_position(header, 'mta_tax')] end, '') as double) end as mta_tax,
        case when regexp_full_match(nullif(case when list_position(header, 'tip_amount') > 0 then fields[list_position(header, 'tip_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'tip_amount') > 0 then fields[list_position(header, 'tip_amount')] end, '') as double) end as tip_amount,
        case when regexp_full_match(nullif(case when list_position(header, 'tolls_amount') > 0 then fields[list_position(header, 'tolls_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'tolls_amount') > 0 then fields[list_position(header, 'tolls_amount')] end, '') as double) end as tolls_amount,
        case when regexp_full_match(nullif(case when list_position(header, 'improvement_surcharge') > 0 then fields[list_position(header, 'improvement_surcharge')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'improvement_surcharge') > 0 then fields[list_position(header, 'improvement_surcharge')] end, '') as double) end as improvement_surcharge,
        case when regexp_full_match(nullif(case when list_position(header, 'total_amount') > 0 then fields[list_position(header, 'total_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'total_amount') > 0 then fields[list_position(header, 'total_amount')] end, '') as double) end as total_amount,
        case when regexp_full_match(nullif(case when list_position(header, 'congestion_surcharge') > 0 then fields[list_position(header, 'congestion_surcharge')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'congestion_surcharge') > 0 then fields[list_position(header, 'congestion_surcharge')] end, '') as double) end as congestion_surcharge
    from data
    where len(fields) = len(header) and (nullif(case when list_position(header, 'vendorid') > 0 then fields[list_position(header, 'vendorid')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'vendorid') > 0 then fields[list_position(header, 'vendorid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'vendorid') > 0 then fields[list_position(header, 'vendorid')] end, ''), '\.0+$', '') as bigint) end is not null) and (nullif(case when list_position(header, 'tpep_pickup_datetime') > 0 then fields[list_position(header, 'tpep_pickup_datetime')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'tpep_pickup_datetime') > 0 then fields[list_position(header, 'tpep_pickup_datetime')] end, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') then try_cast(nullif(case when list_position(header, 'tpep_pickup_datetime') > 0 then fields[list_position(header, 'tpep_pickup_datetime')] end, '') as timestamp) end is not null) and (nullif(case when list_position(header, 'tpep_dropoff_datetime') > 0 then fields[list_position(header, 'tpep_dropoff_datetime')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'tpep_dropoff_datetime') > 0 then fields[list_position(header, 'tpep_dropoff_datetime')] end, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') then try_cast(nullif(case when list_position(header, 'tpep_dropoff_datetime') > 0 then fields[list_position(header, 'tpep_dropoff_datetime')] end, '') as timestamp) end is not null) and (nullif(case when list_position(header, 'passenger_count') > 0 then fields[list_position(header, 'passenger_count')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'passenger_count') > 0 then fields[list_position(header, 'passenger_count')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'passenger_count') > 0 then fields[list_position(header, 'passenger_count')] end, ''), '\.0+$', '') as bigint) end is not null) and (nullif(case when list_position(header, 'trip_distance') > 0 then fields[list_position(header, 'trip_distance')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'trip_distance') > 0 then fields[list_position(header, 'trip_distance')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'trip_distance') > 0 then fields[list_position(header, 'trip_distance')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'ratecodeid') > 0 then fields[list_position(header, 'ratecodeid')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'ratecodeid') > 0 then fields[list_position(header, 'ratecodeid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'ratecodeid') > 0 then fields[list_position(header, 'ratecodeid')] end, ''), '\.0+$', '') as bigint) end is not null) and (nullif(case when list_position(header, 'store_and_fwd_flag') > 0 then fields[list_position(header, 'store_and_fwd_flag')] end, '') is null or nullif(case when list_position(header, 'store_and_fwd_flag') > 0 then fields[list_position(header, 'store_and_fwd_flag')] end, '') is not null) and (nullif(case when list_position(header, 'pulocationid') > 0 then fields[list_position(header, 'pulocationid')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'pulocationid') > 0 then fields[list_position(header, 'pulocationid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'pulocationid') > 0 then fields[list_position(header, 'pulocationid')] end, ''), '\.0+$', '') as bigint) end is not null) and (nullif(case when list_position(header, 'dolocationid') > 0 then fields[list_position(header, 'dolocationid')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'dolocationid') > 0 then fields[list_position(header, 'dolocationid')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'dolocationid') > 0 then fields[list_position(header, 'dolocationid')] end, ''), '\.0+$', '') as bigint) end is not null) and (nullif(case when list_position(header, 'payment_type') > 0 then fields[list_position(header, 'payment_type')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'payment_type') > 0 then fields[list_position(header, 'payment_type')] end, ''), '[+-]?\d+(\.0+)?') then try_cast(regexp_replace(nullif(case when list_position(header, 'payment_type') > 0 then fields[list_position(header, 'payment_type')] end, ''), '\.0+$', '') as bigint) end is not null) and (nullif(case when list_position(header, 'fare_amount') > 0 then fields[list_position(header, 'fare_amount')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'fare_amount') > 0 then fields[list_position(header, 'fare_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'fare_amount') > 0 then fields[list_position(header, 'fare_amount')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'extra') > 0 then fields[list_position(header, 'extra')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'extra') > 0 then fields[list_position(header, 'extra')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'extra') > 0 then fields[list_position(header, 'extra')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'mta_tax') > 0 then fields[list_position(header, 'mta_tax')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'mta_tax') > 0 then fields[list_position(header, 'mta_tax')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'mta_tax') > 0 then fields[list_position(header, 'mta_tax')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'tip_amount') > 0 then fields[list_position(header, 'tip_amount')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'tip_amount') > 0 then fields[list_position(header, 'tip_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'tip_amount') > 0 then fields[list_position(header, 'tip_amount')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'tolls_amount') > 0 then fields[list_position(header, 'tolls_amount')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'tolls_amount') > 0 then fields[list_position(header, 'tolls_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'tolls_amount') > 0 then fields[list_position(header, 'tolls_amount')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'improvement_surcharge') > 0 then fields[list_position(header, 'improvement_surcharge')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'improvement_surcharge') > 0 then fields[list_position(header, 'improvement_surcharge')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'improvement_surcharge') > 0 then fields[list_position(header, 'improvement_surcharge')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'total_amount') > 0 then fields[list_position(header, 'total_amount')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'total_amount') > 0 then fields[list_position(header, 'total_amount')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'total_amount') > 0 then fields[list_position(header, 'total_amount')] end, '') as double) end is not null) and (nullif(case when list_position(header, 'congestion_surcharge') > 0 then fields[list_position(header, 'congestion_surcharge')] end, '') is null or case when regexp_full_match(nullif(case when list_position(header, 'congestion_surcharge') > 0 then fields[list_position(header, 'congestion_surcharge')] end, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(nullif(case when list_position(header, 'congestion_surcharge') > 0 then fields[list_position(header, 'congestion_surcharge')] end, '') as double) end is not null)
)
select source_file, line_number, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge from parsed
