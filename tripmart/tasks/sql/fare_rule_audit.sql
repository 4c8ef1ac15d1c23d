-- Records per delivered taxi file that break a fare rule, to half a cent.
with trips as (
    select source_file, extra, mta_tax, improvement_surcharge, payment_type, tip_amount, total_amount,
           fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
               + coalesce(congestion_surcharge, 0) as parts
    from yellow_tripdata
    union all
    select source_file, extra, mta_tax, improvement_surcharge, payment_type, tip_amount, total_amount,
           fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
               + coalesce(congestion_surcharge, 0)
    from green_tripdata
), broken as (
    select source_file,
           round(abs(extra), 2) not in (0, 0.5, 1) as bad_extra,
           round(abs(mta_tax), 2) not in (0, 0.5) as bad_tax,
           round(abs(improvement_surcharge), 2) <> 0.3 as bad_improvement,
           coalesce(payment_type = 2 and round(tip_amount, 2) <> 0, false) as cash_tip,
           round(total_amount - parts, 2) <> 0 as bad_total
    from trips
)
select source_file, count(*) as n_rows,
       count(*) filter (bad_extra) as n_bad_extra,
       count(*) filter (bad_tax) as n_bad_mta_tax,
       count(*) filter (bad_improvement) as n_bad_improvement_surcharge,
       count(*) filter (cash_tip) as n_cash_tip,
       count(*) filter (bad_total) as n_bad_total,
       count(*) filter (bad_extra or bad_tax or bad_improvement or cash_tip or bad_total) as n_any
from broken
group by source_file
