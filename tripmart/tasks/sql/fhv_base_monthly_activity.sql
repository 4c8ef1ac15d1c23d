-- For-hire trips per base and month with the base's monthly share.
select dispatching_base_num as base, date_trunc('month', pickup_datetime) as pickup_month, count(*) as n_trips,
    100.0 * count(*) / sum(count(*)) over (partition by date_trunc('month', pickup_datetime)) as pct_of_month
from fhv_tripdata group by 1, 2
