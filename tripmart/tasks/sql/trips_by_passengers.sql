-- Green trips on 2019-01-01 with two and with three passengers.
select passenger_count, count(*) as n_trips from green_tripdata
where cast(lpep_pickup_datetime as date) = date '2019-01-01' and passenger_count in (2, 3)
group by passenger_count
