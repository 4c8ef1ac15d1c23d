-- The pickup day with the longest single green trip.
select cast(lpep_pickup_datetime as date) as pickup_date, max(trip_distance) as max_distance
from green_tripdata group by 1
order by max_distance desc nulls last, pickup_date asc limit 1
