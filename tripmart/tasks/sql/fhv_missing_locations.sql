-- For-hire trips with neither location (NULL or NaN).
select count(*) as n_trips from fhv_tripdata
where (PUlocationID is null or isnan(PUlocationID)) and (DOlocationID is null or isnan(DOlocationID))
