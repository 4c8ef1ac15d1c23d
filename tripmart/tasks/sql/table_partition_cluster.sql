-- Rows per pickup-date partition of the for-hire layout.
select cast(pickup_datetime as date) as pickup_date, count(*) as n_rows from fhv_tripdata group by 1
