-- For-hire lake rows with integer location ids and file year and month.
select dispatching_base_num, pickup_datetime, dropOff_datetime,
    case when not isnan(PUlocationID) then cast(PUlocationID as bigint) end as PUlocationID,
    case when not isnan(DOlocationID) then cast(DOlocationID as bigint) end as DOlocationID,
    SR_Flag, Affiliated_base_number, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer) as year, cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer) as month
from fhv_tripdata
