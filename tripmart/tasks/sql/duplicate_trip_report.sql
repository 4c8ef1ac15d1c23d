-- Repeated and colliding taxi records per service.
select 'green' as service,
    (select count(*) from green_tripdata) as n_rows,
    (select count(*) from (select distinct * from green_tripdata)) as n_distinct_rows,
    (select count(*) from green_tripdata where VendorID is null) as n_no_vendor,
    (select count(*) from (select distinct VendorID, lpep_pickup_datetime from green_tripdata where VendorID is not null)) as n_keys,
    (select count(*) from green_tripdata where VendorID is not null)
      - (select count(*) from (select distinct VendorID, lpep_pickup_datetime from green_tripdata where VendorID is not null)) as n_dropped
union all
select 'yellow' as service,
    (select count(*) from yellow_tripdata) as n_rows,
    (select count(*) from (select distinct * from yellow_tripdata)) as n_distinct_rows,
    (select count(*) from yellow_tripdata where VendorID is null) as n_no_vendor,
    (select count(*) from (select distinct VendorID, tpep_pickup_datetime from yellow_tripdata where VendorID is not null)) as n_keys,
    (select count(*) from yellow_tripdata where VendorID is not null)
      - (select count(*) from (select distinct VendorID, tpep_pickup_datetime from yellow_tripdata where VendorID is not null)) as n_dropped
