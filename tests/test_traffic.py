"""Recurring slots, active bases, trips in progress and the zone and day layout."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.operators.frequent import counted, frequent_combinations
from tripmart.plans.road_use import peak_in_progress
from tripmart.sources.tables import YELLOW, read_table
from tripmart.tasks.lake import zone_time_layout
from tripmart.workspace import fresh_database

NOON = dt.datetime(2019, 3, 5, 12)


def minutes(n: float) -> dt.timedelta:
    return dt.timedelta(minutes=n)


def test_frequent_combinations_keep_their_error_with_few_counters(spark):
    pick = random.Random(1)
    rows = [(pick.randint(0, 5_000), 1) for _ in range(20_000)] + [(7, 7)] * 3_000 + [(8, None)] * 9_000
    pick.shuffle(rows)
    exact = Counter(row for row in rows if row[1] is not None)
    share = 1 / 10
    found = frequent_combinations(spark.createDataFrame(rows, "a int, b int").repartition(5), ["a", "b"], share).collect()
    n = exact.total()
    assert {(r.a, r.b) for r in found} >= {key for key, count in exact.items() if count > n * share}
    for r in found:
        assert exact[r.a, r.b] > n * share / 2
        assert 0 <= exact[r.a, r.b] - r.n_estimate <= n * share / 4


def test_counters_fall_together():
    keys = np.array([[1, 1], [2, 2], [1, 1], [3, 3], [1, 1], [2, 2]])
    kept, counts = counted(keys, np.ones(6, int), 2)
    assert kept.tolist() == [[1, 1], [2, 2]] and counts.tolist() == [2, 1]
    assert len(counted(keys[:0], np.zeros(0, int), 2)[0]) == 0


def test_peak_counts_carried_trips_and_not_those_that_end_as_others_begin(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, NOON, NOON + minutes(10)),
        (2, NOON + minutes(10), NOON + minutes(20)),  # begins as the first ends
        (2, NOON + minutes(10), NOON + minutes(20)),  # delivered twice
        (3, NOON + minutes(15), NOON + 2 * day),
        (4, NOON + minutes(16), NOON + 2 * day),
        (5, NOON + day, NOON + day + minutes(1)),
        (6, NOON + 5 * day, NOON + 5 * day),  # takes no time
        (7, NOON + 5 * day, None),
        (8, NOON + 5 * day, NOON),
        (9, dt.datetime(2019, 3, 7), NOON + 3 * day),
    ]
    found = peak_in_progress(spark.createDataFrame(rows, "id int, b timestamp_ntz, e timestamp_ntz"), "b", "e")
    assert sorted(map(tuple, found.collect())) == [
        (NOON.date(), 3, NOON + minutes(16)),
        ((NOON + day).date(), 3, NOON + day),
        ((NOON + 2 * day).date(), 3, dt.datetime(2019, 3, 7)),
    ]


def test_peaks_deal_trips_out_before_comparing_them(spark):
    trips = spark.createDataFrame([(1, NOON, NOON + minutes(10))], "id int, b timestamp_ntz, e timestamp_ntz")
    plan = peak_in_progress(trips, "b", "e")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.rpartition("Exchange")[2]  # what runs on the input's own splits


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_zone_and_day_layout_stores_every_row_and_opens_few_files(spark, data_root, tables):
    database = fresh_database(spark)
    report = zone_time_layout(spark, f"{data_root}/{tables}", database).collect()
    stored, given = spark.table(f"{database}.yellow_by_zone_and_day"), read_table(spark, f"{data_root}/{tables}", YELLOW)
    assert stored.exceptAll(given).count() == given.exceptAll(stored).count() == 0
    file = F.col("_metadata.file_path")
    sizes = [r["count"] for r in stored.groupBy(file).count().collect()]
    assert len(sizes) >= 64 and max(sizes) <= 3 * sum(sizes) / len(sizes)

    for name, column in (("PULocationID", F.col("PULocationID")), ("pickup_date", F.to_date("tpep_pickup_datetime"))):
        ranges = [(r.low, r.high) for r in stored.groupBy(file).agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()]
        counts = Counter(r[0] for r in given.select(column).collect() if r[0] is not None)
        rows = [r for r in report if r.filter_column == name]
        expected = {str(v): (n, sum(low is not None and low <= v <= high for low, high in ranges), len(sizes)) for v, n in counts.items()}
        assert {r.filter_value: (r.n_rows, r.n_files_open, r.n_files) for r in rows} == expected
        assert sum(r.n_files_open for r in rows) / len(rows) <= len(sizes) / 2
