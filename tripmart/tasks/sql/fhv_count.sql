-- For-hire trip records.
select count(*) as n_trips from fhv_tripdata
