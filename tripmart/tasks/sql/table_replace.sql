-- The stored copy of every for-hire row.
select * from fhv_tripdata
