-- Rows per loaded month of the yellow 2019 backfill.
select 'yellow' as service, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer) as year, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer) as month, count(*) as n_rows
from yellow_tripdata
where cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer) = 2019 and cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer) between 1 and 12 and source_file like '%yellow_tripdata_%'
group by 1, 2, 3
