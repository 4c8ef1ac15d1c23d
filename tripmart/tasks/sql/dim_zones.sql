-- Zone dimension: the Boro service zone renamed Green.
with
dim_zones as (
    select cast(locationid as bigint) as locationid, borough, zone,
           replace(service_zone, 'Boro', 'Green') as service_zone
    from taxi_zone_lookup
)
select * from dim_zones
