-- Rows per written lake partition of the green files.
select 'green' as service, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer) as year, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer) as month, count(*) as n_rows
from green_tripdata group by 1, 2, 3
