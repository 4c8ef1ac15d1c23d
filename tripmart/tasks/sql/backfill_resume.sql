-- Every requested lake month, whether it was pending, and its delivered rows.
with runs as (
    select * from backfill_requests where flow_name in ('web_to_lake', 'fhv_web_to_lake')
),
requested as (
    select distinct service, year, m as month from (select service, year, unnest(months) as m from runs) where m between 1 and 12
),
finished as (
    select distinct service, year, m as month from (select service, year, unnest(months_done) as m from runs where months_done is not null)
),
rows as (
    select 'yellow' as service, source_file from yellow_tripdata
    union all select 'green', source_file from green_tripdata
    union all select 'fhv', source_file from fhv_tripdata
),
counts as (
    select regexp_extract(source_file, '([A-Za-z]+)_tripdata_', 1) as file_service,
        cast(cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 1) as integer) as bigint) as year, cast(cast(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})', 2) as integer) as bigint) as month, service, count(*) as n
    from rows group by all
)
select r.service, r.year, r.month, f.month is null as was_pending, coalesce(c.n, 0) as n_rows
from requested r
left join finished f using (service, year, month)
left join counts c on c.service = r.service and c.file_service = r.service and c.year = r.year and c.month = r.month
