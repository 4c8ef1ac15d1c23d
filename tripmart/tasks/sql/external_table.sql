-- Every for-hire row read through the external table.
select * from fhv_tripdata
