-- The warehouse table after appending every yellow row once.
select * from yellow_tripdata
