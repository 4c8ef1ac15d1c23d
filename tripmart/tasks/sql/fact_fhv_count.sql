-- For-hire trips between known zones.
with
stg_fhv as (
    select
        md5(coalesce(dispatching_base_num, '') || '-'
            || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00', '')) as tripid,
        dispatching_base_num,
        case when not isnan(PUlocationID) then cast(round(PUlocationID) as bigint) end as pickup_locationid,
        case when not isnan(DOlocationID) then cast(round(DOlocationID) as bigint) end as dropoff_locationid,
        Affiliated_base_number as affiliated_base_num,
        pickup_datetime,
        dropOff_datetime as dropoff_datetime,
        SR_Flag
    from fhv_tripdata
),
dim_zones as (
    select cast(locationid as bigint) as locationid, borough, zone,
           replace(service_zone, 'Boro', 'Green') as service_zone
    from taxi_zone_lookup
),
known_zones as (
    select * from dim_zones where borough != 'Unknown'
),
fact_fhv_trips as (
    select t.tripid, t.dispatching_base_num, t.affiliated_base_num,
        t.pickup_locationid, p.borough as pickup_borough, p.zone as pickup_zone,
        t.dropoff_locationid, d.borough as dropoff_borough, d.zone as dropoff_zone,
        t.pickup_datetime, t.dropoff_datetime, t.SR_Flag
    from stg_fhv t
    join known_zones p on t.pickup_locationid = p.locationid
    join known_zones d on t.dropoff_locationid = d.locationid
)
select count(*) as n_trips from fact_fhv_trips
