-- Green trips with zone names at both ends, Unknown zones kept.
select t.*, p.zone as pickup_zone, d.zone as dropoff_zone
from (select * exclude (source_file) from green_tripdata) t
join taxi_zone_lookup p on t.PULocationID = p.locationid
join taxi_zone_lookup d on t.DOLocationID = d.locationid
