-- Distinct affiliated base numbers, NULL included.
select distinct Affiliated_base_number from fhv_tripdata
