-- Exact distinct affiliated base numbers.
select count(distinct Affiliated_base_number) as n_bases from fhv_tripdata
