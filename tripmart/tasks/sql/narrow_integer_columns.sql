-- Whether each for-hire float column holds only whole numbers, and its NaN count.
select 'PUlocationID' as column_name,
    coalesce(bool_and(PUlocationID = floor(PUlocationID)) filter (where PUlocationID is not null and not isnan(PUlocationID)), true) as all_whole,
    count(*) filter (where isnan(PUlocationID)) as n_nan
from fhv_tripdata
union all
select 'DOlocationID' as column_name,
    coalesce(bool_and(DOlocationID = floor(DOlocationID)) filter (where DOlocationID is not null and not isnan(DOlocationID)), true) as all_whole,
    count(*) filter (where isnan(DOlocationID)) as n_nan
from fhv_tripdata
union all
select 'SR_Flag' as column_name,
    coalesce(bool_and(SR_Flag = floor(SR_Flag)) filter (where SR_Flag is not null and not isnan(SR_Flag)), true) as all_whole,
    count(*) filter (where isnan(SR_Flag)) as n_nan
from fhv_tripdata
