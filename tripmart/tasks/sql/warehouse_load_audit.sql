-- Lake months that appending warehouse loads missed or repeated.
with runs as (
    select * from backfill_requests where flow_name = 'lake_to_table'
), listed as (
    select service, year, unnest(months) as month, 0 as done from runs
    union all
    select service, year, unnest(months_done), 1 from runs
), loads as (
    select service, year, month, sum(done)::bigint as n_loads
    from listed
    where month between 1 and 12
    group by all
), files as (
    select source_file from yellow_tripdata
    union all
    select source_file from green_tripdata
    union all
    select source_file from fhv_tripdata
), sized as (
    select l.*, (
        select count(*) from files f
        where f.source_file = l.service || '_tripdata_' || l.year || '-' || lpad(l.month::text, 2, '0') || '.csv.gz'
    ) as n_lake_rows
    from loads l
)
select *,
       case when n_loads = 0 then n_lake_rows else 0 end as n_missing_rows,
       n_lake_rows * greatest(n_loads - 1, 0) as n_surplus_rows
from sized
