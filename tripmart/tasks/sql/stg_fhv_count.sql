-- Staged for-hire trips.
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
)
select count(*) as n_trips from stg_fhv
