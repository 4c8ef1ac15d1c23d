"""Lake writes, catalog tables, layout pruning, JDBC, URL fetch and the seed."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tripmart.sinks.layout import day_clustered
from tripmart.sinks.tables import append_table, external_table, replace_table
from tripmart.sources.urls import fetch_lines
from tripmart.tasks.lake import bases_in_range
from tripmart.workspace import fresh_database, fresh_folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_replace_table_leaves_nothing_of_the_old_table(spark):
    db = fresh_database(spark)
    replace_table(spark.createDataFrame([(1, "x")], "a int, b string"), f"{db}.t")
    new = spark.createDataFrame([(dt.datetime(2019, 1, 1), 2.5)], "c timestamp_ntz, d double")
    replace_table(new, f"{db}.t")
    stored = replace_table(new, f"{db}.t")
    assert stored.columns == ["c", "d"] and _rows(stored) == _rows(new)


def test_a_failed_replacement_leaves_the_old_rows(spark):
    db = fresh_database(spark)
    old = spark.createDataFrame([(1, "x")], "a int, b string")
    replace_table(old, f"{db}.t")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).alias("c"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, f"{db}.t")
    assert _rows(spark.table(f"{db}.t")) == _rows(old)


def test_a_replaced_table_is_managed_and_open_readers_keep_their_rows(spark):
    db = fresh_database(spark)
    append_table(spark.range(2), f"{db}.t")  # a plain table had the name before
    first = replace_table(spark.range(5), f"{db}.t")
    replace_table(spark.range(7), f"{db}.t")
    assert first.count() == 5 and spark.table(f"{db}.t").count() == 7
    assert spark.catalog.getTable(f"{db}.t").tableType == "MANAGED"
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]


def test_replaced_tables_take_appended_rows(spark):
    db = fresh_database(spark)
    replace_table(spark.range(5), f"{db}.t")
    replace_table(spark.range(7), f"{db}.t")
    assert append_table(spark.range(3), f"{db}.t").count() == 10
    assert replace_table(spark.table(f"{db}.t").where("id < 2"), f"{db}.t").count() == 4


def test_replacing_changes_columns_and_partitions(spark):
    db = fresh_database(spark)
    replace_table(spark.range(5), f"{db}.t")
    halves = spark.range(6).select((F.col("id") % 2).alias("half"), F.col("id").alias("n"))
    for _ in range(2):
        assert _rows(replace_table(halves, f"{db}.t", ["half"]).select("half", "n")) == _rows(halves)
    assert replace_table(spark.range(3), f"{db}.t").columns == ["id"]


def test_append_twice_doubles_and_batches_are_bounded(spark):
    db = fresh_database(spark)
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    append_table(df, f"{db}.t", batch_rows=3)
    stored = append_table(df, f"{db}.t", batch_rows=3)
    assert stored.count() == 20
    files = stored.inputFiles()
    assert len(files) >= 8


def test_external_table_reads_files_in_place(spark):
    path = fresh_folder(spark, "files")
    df = spark.range(5)
    df.write.parquet(path)
    db = fresh_database(spark)
    table = external_table(spark, f"{db}.ext", path)
    assert _rows(table) == _rows(df)
    again = external_table(spark, f"{db}.ext", path)
    assert again.count() == 5


def test_day_layout_prunes_to_the_requested_days(spark):
    rows = [
        ("B1", dt.datetime(2019, 3, 31, 23, 59, 59), "b2"),
        ("B1", dt.datetime(2019, 4, 1, 0, 0, 0), "b3"),
        ("B1", dt.datetime(2019, 3, 1, 0, 0, 0), None),
        ("B1", dt.datetime(2008, 5, 1, 0, 0, 0), "b9"),
    ]
    df = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime timestamp_ntz, Affiliated_base_number string")
    db = fresh_database(spark)
    table = replace_table(day_clustered(df), f"{db}.by_day", partition_by=["pickup_date"])
    assert table.select("pickup_date").distinct().count() == 4
    march = bases_in_range(table, dt.date(2019, 3, 1), dt.date(2019, 3, 31))
    assert sorted((r[0] or "") for r in march.collect()) == ["", "b2"]
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_url_fetch_reads_every_line_once(spark):
    folder = tempfile.mkdtemp(prefix="tripmart-urls-")
    files = {"a.csv.gz": ["h1,h2", "1,2", "3,4"], "b.csv": ["h1,h2", "5,6"]}
    for name, lines in files.items():
        path = os.path.join(folder, name)
        opener = gzip.open if name.endswith(".gz") else open
        with opener(path, "wt") as out:
            out.write("\n".join(lines) + "\n")
    urls = spark.createDataFrame([(n, "file://" + os.path.join(folder, n)) for n in files], "source_file string, url string")
    got = sorted(tuple(r) for r in fetch_lines(urls).collect())
    want = sorted((n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_day_layout_spreads_a_pile_of_identical_rows(spark):
    copies = [("B1", dt.datetime(2019, 3, 5, 8, 0), "B9")] * 3000 + [("B2", dt.datetime(2019, 3, 6, 8, 0), "B8")] * 10
    df = spark.createDataFrame(copies, "dispatching_base_num string, pickup_datetime timestamp_ntz, Affiliated_base_number string")
    path = fresh_folder(spark, "layout")
    day_clustered(df, tasks=8).write.partitionBy("pickup_date").parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() == 3010
    files = [f for f in stored.inputFiles() if "pickup_date=2019-03-05" in f]
    assert len(files) >= 4


def test_each_url_gets_its_own_task(spark):
    from pyspark.sql.functions import spark_partition_id

    folder = tempfile.mkdtemp(prefix="tripmart-urls-")
    names = [f"f{i}.csv" for i in range(6)]
    for name in names:
        with open(os.path.join(folder, name), "w") as out:
            out.write("h\n1\n")
    urls = spark.createDataFrame([(n, "file://" + os.path.join(folder, n)) for n in names], "source_file string, url string")
    fetched = fetch_lines(urls, max_tasks=6).withColumn("task", spark_partition_id())
    tasks = {r.source_file: r.task for r in fetched.collect()}
    assert len(set(tasks.values())) == 6
