-- Missing and zero passenger counts per yellow file, before and after cleaning.
select source_file, count(*) as n_rows,
    count(*) filter (where passenger_count is null) as n_missing_passengers,
    count(*) filter (where passenger_count = 0) as n_zero_passengers,
    count(*) filter (where passenger_count is distinct from 0) as n_after_zero_filter,
    count(*) filter (where coalesce(passenger_count, 0) is null) as n_missing_after_fill
from yellow_tripdata group by source_file
