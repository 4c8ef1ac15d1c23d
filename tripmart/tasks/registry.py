"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.tasks import audits, lake, questions, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "stg_green_tripdata": warehouse.stg_green_tripdata,
    "stg_yellow_tripdata": warehouse.stg_yellow_tripdata,
    "stg_fhv_tripdata": warehouse.stg_fhv_tripdata,
    "test_run_limit": warehouse.trial_green_staging,
    "dim_zones": warehouse.dim_zones,
    "fact_trips": warehouse.fact_trips,
    "fact_fhv_trips": warehouse.fact_fhv_trips,
    "dim_monthly_zone_revenue": warehouse.dim_monthly_zone_revenue,
    "warehouse_build": warehouse.build_warehouse_report_failures,
    "files_to_revenue_mart": warehouse.files_to_revenue_mart,
    "check_unique": warehouse.unique_trip_keys,
    "check_not_null": warehouse.missing_trip_keys,
    "check_relationships": warehouse.orphan_zone_ids,
    "check_accepted_values": warehouse.unaccepted_payment_types,
    "quality_report": warehouse.data_test_report,
    "data_test_history": warehouse.data_test_history,
    "trip_count": questions.trip_count,
    "trips_on_day": questions.trips_on_day,
    "longest_trip_day": questions.longest_trip_day,
    "trips_by_passengers": questions.trips_by_passengers,
    "trips_with_zones": questions.trips_with_zones,
    "top_tip_destination": questions.top_tip_destination,
    "fhv_count": questions.fhv_count,
    "fhv_bases": questions.fhv_bases,
    "fhv_missing_locations": questions.fhv_missing_locations,
    "fhv_distinct_base_count": questions.fhv_distinct_base_count,
    "approx_distinct_bases": questions.approx_distinct_bases,
    "approx_monthly_distinct_bases": questions.approx_monthly_distinct_bases,
    "fact_count_by_years": questions.fact_count_by_years,
    "service_share": questions.service_share,
    "stg_fhv_count": questions.stg_fhv_count,
    "fact_fhv_count": questions.fact_fhv_count,
    "fhv_busiest_month": questions.fhv_busiest_month,
    "late_rows_report": questions.late_rows_report,
    "duplicate_trip_report": questions.duplicate_trip_report,
    "clean_audit": questions.clean_audit,
    "batch_profile": questions.batch_profile,
    "trip_time_anomalies": questions.trip_time_anomalies,
    "zone_pair_flows": questions.zone_pair_flows,
    "fhv_base_monthly_activity": questions.fhv_base_monthly_activity,
    "zone_revenue_month_over_month": questions.zone_revenue_month_over_month,
    "late_row_impact": questions.late_row_impact,
    "zone_dispatch_coverage": questions.zone_dispatch_coverage,
    "fhv_trip_durations": questions.fhv_trip_durations,
    "monthly_payment_mix": questions.monthly_payment_mix,
    "vendor_record_quality": audits.vendor_record_quality,
    "fare_rule_audit": audits.fare_rule_audit,
    "revenue_reconciliation": audits.revenue_reconciliation,
    "zone_market_shares": audits.zone_market_shares,
    "warehouse_load_audit": audits.warehouse_load_audit,
    "lake_write": lake.lake_write,
    "lake_backfill": lake.lake_backfill,
    "fhv_backfill": lake.fhv_backfill,
    "csv_to_lake": lake.csv_to_lake,
    "lake_month_scan": lake.lake_month_scan,
    "backfill_resume": lake.backfill_resume,
    "table_append": lake.table_append,
    "lake_to_table": lake.lake_to_table,
    "lake_clean_to_table": lake.lake_clean_to_table,
    "table_replace": lake.table_replace,
    "external_table": lake.external_fhv_table,
    "table_partition_cluster": lake.table_partition_cluster,
    "fhv_bases_in_range": lake.fhv_bases_in_range,
    "fhv_lake_tables": lake.fhv_lake_tables,
    "narrow_integer_columns": lake.narrow_integer_columns,
    "zone_time_layout": lake.zone_time_layout,
}
