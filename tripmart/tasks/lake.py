"""Jobs that lay trip records out in the lake and in catalog tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions import file_month, file_year
from tripmart.operators.cleaning import clean_fhv, fill_missing_passengers, narrow_columns, whole_number_columns
from tripmart.plans import backfill
from tripmart.schemas import BIGINT, FHV_COLUMNS, SERVICE_COLUMNS, ddl
from tripmart.sinks import lake
from tripmart.sinks.curve import FEWEST_FILES, along_curve, files_to_open
from tripmart.sinks.layout import LAYOUT_FILE_ROWS, day_clustered
from tripmart.sinks.tables import append_table, external_table, replace_table
from tripmart.sources import csv_lines
from tripmart.sources.tables import CSV_LINES, FHV, GREEN, SERVICE_TABLES, YELLOW, read_table
from tripmart.workspace import fresh_database, fresh_folder, table_path

log = logging.getLogger(__name__)

# Default parameters of the lake jobs: the month converted from CSV, the
# months backfilled, the month scanned and the months loaded into a table.
CSV_MONTH = ("yellow", 2019, 3)
BACKFILL = ("yellow", 2019, list(range(1, 13)))
SCAN_MONTH = ("green", 2019, 7)
TABLE_MONTHS = ("yellow", [(2019, 2), (2019, 3)])
CLEAN_MONTH = ("yellow", 2019, 1)
FHV_LOCATIONS = ("PUlocationID", "DOlocationID")
RANGE_START, RANGE_END = dt.date(2019, 3, 1), dt.date(2019, 3, 31)


def monthly_file_name(service: str, year: int, month: int) -> str:
    """Name of the file delivering a service-month."""
    return f"{service}_tripdata_{year:04d}-{month:02d}.csv.gz"


def _in_months(df: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    names = F.col("source_file")
    cond = None
    for year, month in months:
        c = names.endswith(f"_tripdata_{year:04d}-{month:02d}.csv.gz")
        cond = c if cond is None else cond | c
    return df.where(cond)


# ---------------------------------------------------------------- lake writes


def lake_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all green rows to the lake by file month; rows per written partition."""
    root = root or fresh_folder(spark, "lake")
    rows = lake.with_file_month(read_table(spark, tables_dir, GREEN), "green")
    lake.write_months(rows, root)
    return lake.partition_counts(spark, root, rows)


def lake_backfill(
    spark: SparkSession, tables_dir: str, root: str | None = None, request: tuple = BACKFILL
) -> DataFrame:
    """Load the requested months of one service into the lake; rows per loaded month."""
    service, year, months = request
    root = root or fresh_folder(spark, "lake")
    table = read_table(spark, tables_dir, SERVICE_TABLES[service])
    rows = lake.with_file_month(_in_months(table, [(year, m) for m in months]), service)
    lake.write_months(rows, root)
    return lake.partition_counts(spark, root, rows)


def fhv_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every for-hire month into the lake with integer location ids; the lake rows."""
    root = root or fresh_folder(spark, "fhv-lake")
    rows = clean_fhv(lake.with_file_month(read_table(spark, tables_dir, FHV))).drop("source_file")
    lake.write_months(rows, root, lake.FHV_PARTITIONS)
    stored = lake.read_lake(spark, root)
    return stored.select(*rows.columns)


def csv_to_lake(spark: SparkSession, tables_dir: str, root: str | None = None, month: tuple = CSV_MONTH) -> DataFrame:
    """Convert one service-month of delivered CSV files into the lake; the month's lake rows."""
    service, year, mon = month
    root = root or fresh_folder(spark, "lake")
    lines = read_table(spark, tables_dir, CSV_LINES)
    rows = csv_lines.read_service(lines, service, year, mon).drop("line_number")
    rows = lake.with_file_month(rows, service).drop("source_file")
    written = Observation("written")
    lake.write_months(rows.observe(written, F.count(F.lit(1)).alias("rows")), root)
    stored = lake.read_month(spark, root, service, year, mon)
    log.info("%s %d-%02d: %s rows written, types %s", service, year, mon, written.get["rows"], stored.dtypes)
    names = [c for c, _ in SERVICE_COLUMNS[service]]
    return stored.select(*names, "service", "year", "month")


def lake_month_scan(spark: SparkSession, tables_dir: str, month: tuple = SCAN_MONTH) -> DataFrame:
    """Every row delivered by one service-month's file, late pickups included."""
    service, year, mon = month
    table = read_table(spark, tables_dir, SERVICE_TABLES[service])
    return table.where(F.col("source_file") == monthly_file_name(service, year, mon))


def backfill_resume(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Restart monthly lake loads: load the requested months that the lake lacks, report every requested month."""
    root = root or fresh_folder(spark, "lake")
    status = backfill.month_status(read_table(spark, tables_dir, "backfill_requests"))
    trips = {service: read_table(spark, tables_dir, table) for service, table in SERVICE_TABLES.items()}
    backfill.load_missing(status, trips, root)
    return backfill.report(status, trips)


def repair_fhv_lake(spark: SparkSession, root: str) -> DataFrame:
    """Give all months of a for-hire lake integer location ids; the repair and the ids of each month."""
    columns = [(name, BIGINT if name in FHV_LOCATIONS else kind) for name, kind in FHV_COLUMNS]
    declared = StructType.fromDDL(f"{ddl(columns)}, source_file string, year int, month int")
    repaired = lake.repair_types(spark, root, declared, lake.FHV_PARTITIONS)
    counts = lake.read_lake(spark, root, declared).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("PUlocationID").alias("n_pickup_ids"),
        F.count("DOlocationID").alias("n_dropoff_ids"),
    )
    return repaired.join(counts, ["year", "month"])


# ---------------------------------------------------------------- catalog tables


def table_append(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Append every yellow row to a new warehouse table in bounded batches; the table."""
    database = database or fresh_database(spark)
    return append_table(read_table(spark, tables_dir, YELLOW), f"{database}.yellow_trips")


def _rows_per_month(rows: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Rows of each requested month, 0 for a month without any; reads only the two month columns."""
    counts = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
    wanted = rows.sparkSession.createDataFrame(months, "year int, month int")
    return wanted.join(counts, ["year", "month"], "left").select(
        "year", "month", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def lake_to_table(
    spark: SparkSession, tables_dir: str, database: str | None = None, request: tuple = TABLE_MONTHS
) -> DataFrame:
    """Append the requested months of one service to a table; rows per requested month."""
    service, months = request
    database = database or fresh_database(spark)
    rows = _in_months(read_table(spark, tables_dir, SERVICE_TABLES[service]), months)
    append_table(rows, f"{database}.{service}_trips")
    return _rows_per_month(
        rows.select(file_year("source_file").alias("year"), file_month("source_file").alias("month")), months
    )


def lake_clean_to_table(
    spark: SparkSession, tables_dir: str, database: str | None = None, month: tuple = CLEAN_MONTH
) -> DataFrame:
    """Load one lake month into a table with missing passenger counts set to 0; the rows appended."""
    service, year, mon = month
    database = database or fresh_database(spark)
    rows = read_table(spark, tables_dir, SERVICE_TABLES[service]).where(
        F.col("source_file") == monthly_file_name(service, year, mon)
    )
    before, after = Observation("before"), Observation("after")
    missing = F.count_if(F.col("passenger_count").isNull()).alias("missing_passengers")
    cleaned = fill_missing_passengers(rows.observe(before, missing)).observe(after, missing)
    table = append_table(cleaned, f"{database}.{service}_clean")
    log.info(
        "missing passenger counts: %s before, %s after",
        before.get["missing_passengers"], after.get["missing_passengers"],
    )
    return table


def table_replace(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store every for-hire row as a table, replacing any old table of the name."""
    database = database or fresh_database(spark)
    return replace_table(read_table(spark, tables_dir, FHV), f"{database}.fhv_trips")


def external_fhv_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The for-hire files registered as a table in place, and read through it."""
    database = database or fresh_database(spark)
    return external_table(spark, f"{database}.fhv_external", table_path(tables_dir, FHV))


def day_clustered_table(spark: SparkSession, tables_dir: str, database: str) -> DataFrame:
    """Store the for-hire trips in ``database`` by pickup day, clustered by affiliated base."""
    trips = day_clustered(read_table(spark, tables_dir, FHV))
    return replace_table(trips, f"{database}.fhv_by_day", ["pickup_date"], LAYOUT_FILE_ROWS)


def table_partition_cluster(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store for-hire trips by pickup day, clustered by affiliated base; rows per day."""
    database = database or fresh_database(spark)
    table = day_clustered_table(spark, tables_dir, database)
    return table.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n_rows"))


def bases_in_range(table: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct affiliated bases picked up between two dates, read by date partition."""
    return (
        table.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
        .select("Affiliated_base_number")
        .distinct()
    )


def fhv_bases_in_range(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Distinct affiliated bases of March 2019 pickups from the day-partitioned table."""
    database = database or fresh_database(spark)
    table = day_clustered_table(spark, tables_dir, database)
    return bases_in_range(table, RANGE_START, RANGE_END)


def fhv_lake_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The for-hire lake as an external table, a plain copy and a day-partitioned copy."""
    database = database or fresh_database(spark)
    external = external_fhv_table(spark, tables_dir, database)
    plain = replace_table(read_table(spark, tables_dir, FHV), f"{database}.fhv_plain")
    by_day = day_clustered_table(spark, tables_dir, database)
    parts = [
        t.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, t in (("external", external), ("plain", plain), ("partitioned", by_day))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def zone_time_layout(
    spark: SparkSession, tables_dir: str, database: str | None = None, files: int = FEWEST_FILES
) -> DataFrame:
    """Store yellow trips so that a filter on pickup zone or pickup day opens few files; the files per value.

    ``sinks.curve.files_for`` gives the number of files for a larger table.
    """
    table = f"{database or fresh_database(spark)}.yellow_by_zone_and_day"
    zone, day = F.col("PULocationID"), F.to_date("tpep_pickup_datetime")
    trips = along_curve(read_table(spark, tables_dir, YELLOW), [zone, F.unix_date(day)], files)
    stored = replace_table(trips, table)
    return files_to_open(stored, {"PULocationID": zone, "pickup_date": day})


def narrow_integer_columns(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Decide once which for-hire float columns hold whole numbers; store them narrowed."""
    database = database or fresh_database(spark)
    fhv = read_table(spark, tables_dir, FHV)
    report = replace_table(whole_number_columns(fhv), f"{database}.fhv_whole_number_columns")
    whole = [r.column_name for r in report.where("all_whole").select("column_name").collect()]
    replace_table(narrow_columns(fhv, whole), f"{database}.fhv_narrowed")
    return report



# ---------------------------------------------------------------- end-to-end flows


def web_to_lake(
    urls: DataFrame, service: str, root: str, sentinel: float | None = None
) -> DataFrame:
    """Fetch monthly CSV files from ``urls`` (``source_file``, ``url``) into the lake; rows per month.

    Each file is fetched once by one executor, parsed by header name with
    the service's declared types (for-hire location ids become integers, a
    fractional id fails the job), optionally has a numeric sentinel turned
    into NULL, and lands in the month its file name states, replacing only
    that month.
    """
    from tripmart.operators.cleaning import sentinel_to_null
    from tripmart.tasks.ingest import fetch_and_read

    spark = urls.sparkSession
    rows = fetch_and_read(urls, service).drop("line_number")
    if service == "fhv":
        rows = clean_fhv(rows)
    if sentinel is not None:
        rows = sentinel_to_null(rows, sentinel)
    rows = lake.with_file_month(rows, service)
    written = Observation("fetched")
    lake.write_months(rows.observe(written, F.count(F.lit(1)).alias("rows")), root)
    log.info("%s: %s rows fetched, types %s", service, written.get["rows"], rows.dtypes)
    lake.read_lake(spark, root, rows.schema).where(F.col("service") == service).show(2, truncate=False)
    return lake.partition_counts(spark, root, rows)


def lake_months_to_table(
    spark: SparkSession,
    root: str,
    service: str,
    months: list[tuple[int, int]],
    table: str,
    fill_passengers: bool = False,
) -> DataFrame:
    """Append lake months of one service to ``table`` in bounded batches; rows per requested month.

    Only the requested month folders are read.  With ``fill_passengers`` a
    missing passenger count is stored as 0.  A requested month the lake
    lacks reports 0 rows.
    """
    requested = None
    for year, month in months:
        one = (F.col("year") == year) & (F.col("month") == month)
        requested = one if requested is None else requested | one
    rows = lake.read_lake(spark, root).where((F.col("service") == service) & requested)
    stored = fill_missing_passengers(rows) if fill_passengers else rows
    append_table(stored.drop("service", "year", "month"), table)
    return _rows_per_month(rows, months)
