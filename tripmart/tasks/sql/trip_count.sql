-- Number of raw green trip records.
select count(*) as n_trips from green_tripdata
