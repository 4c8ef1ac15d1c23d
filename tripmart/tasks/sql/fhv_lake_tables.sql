-- Row counts of the external, plain and partitioned for-hire tables.
select 'external' as table_name, count(*) as n_rows from fhv_tripdata
union all select 'plain', count(*) from fhv_tripdata
union all select 'partitioned', count(*) from fhv_tripdata
