-- Distinct affiliated bases of for-hire trips picked up in March 2019.
select distinct Affiliated_base_number from fhv_tripdata
where cast(pickup_datetime as date) between date '2019-03-01' and date '2019-03-31'
