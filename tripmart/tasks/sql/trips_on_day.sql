-- Green trips picked up on 2019-01-15.
select count(*) as n_trips from green_tripdata
where lpep_pickup_datetime >= timestamp '2019-01-15 00:00:00'
  and lpep_pickup_datetime < timestamp '2019-01-16 00:00:00'
