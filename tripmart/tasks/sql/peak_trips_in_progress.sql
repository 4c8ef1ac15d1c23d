-- Trips in progress change only where one begins or ends; each date also starts with a moment of its own.
WITH trips AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM (SELECT DISTINCT * FROM yellow_tripdata)
    UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM (SELECT DISTINCT * FROM green_tripdata)
    UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime FROM (SELECT DISTINCT * FROM fhv_tripdata)
),
counted AS (SELECT * FROM trips WHERE e > b),
events AS (
    SELECT service, b AS moment, 1 AS change FROM counted
    UNION ALL SELECT service, e, -1 FROM counted
    UNION ALL SELECT DISTINCT service, date_trunc('day', b)::TIMESTAMP, 0 FROM counted
),
totals AS (
    SELECT DISTINCT service, moment, sum(change) OVER (PARTITION BY service ORDER BY moment) AS n FROM events
)
SELECT
    service,
    moment::DATE AS trip_date,
    max(n)::BIGINT AS peak_trips,
    arg_min(moment, (-n, moment)) AS peak_at
FROM totals
WHERE (service, moment::DATE) IN (SELECT (service, b::DATE) FROM counted)
GROUP BY service, moment::DATE
