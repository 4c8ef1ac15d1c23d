-- Dropoff zone with the largest tip on green trips from Gull Harbour.
select p.zone as pickup_zone, d.zone as dropoff_zone, max(t.tip_amount) as max_tip
from green_tripdata t
join taxi_zone_lookup p on t.PULocationID = p.locationid
join taxi_zone_lookup d on t.DOLocationID = d.locationid
where p.zone = 'Gull Harbour'
group by 1, 2
order by max_tip desc nulls last, dropoff_zone asc limit 1
