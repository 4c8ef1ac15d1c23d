-- Yellow 2019-01 lake rows with missing passenger counts set to 0.
select * replace (coalesce(passenger_count, 0) as passenger_count) from yellow_tripdata where source_file = 'yellow_tripdata_2019-01.csv.gz'
