-- Rows delivered by the green 2019-07 file.
select * from green_tripdata where source_file = 'green_tripdata_2019-07.csv.gz'
