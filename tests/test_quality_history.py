"""The data tests month by month equal the full report over all months so far."""

from __future__ import annotations

import datetime as dt

from tests.rows import green, green_row, yellow, yellow_row, zones
from tripmart.operators.quality import quality_report
from tripmart.plans import models
from tripmart.plans.quality_history import add_month, results_by_month
from tripmart.plans.warehouse import project_tests
from tripmart.workspace import fresh_folder


def test_each_month_equals_the_full_report_so_far(spark):
    at = lambda month, second, part=0: dt.datetime(2019, month, 3, 8, 0, second, part)
    months = {
        201901: (
            [green_row(lpep_pickup_datetime=at(1, 1), DOLocationID=999), green_row(lpep_pickup_datetime=at(1, 2), total_amount=None), green_row(VendorID=None)],
            [yellow_row(tpep_pickup_datetime=at(1, 1), payment_type=0)],
        ),
        201902: (
            [green_row(lpep_pickup_datetime=at(1, 1), DOLocationID=999), green_row(lpep_pickup_datetime=at(1, 3)), green_row(lpep_pickup_datetime=at(2, 4), PULocationID=0)],
            [yellow_row(tpep_pickup_datetime=at(2, 1), payment_type=0), yellow_row(tpep_pickup_datetime=at(1, 1, 500), payment_type=9)],
        ),
        201903: ([], [yellow_row(tpep_pickup_datetime=at(1, 1), payment_type=0), yellow_row(tpep_pickup_datetime=dt.datetime(2088, 1, 1), total_amount=None)]),
    }
    root, so_far, expected = fresh_folder(spark, "tested"), ([], []), set()
    for month, (green_rows, yellow_rows) in months.items():
        for _ in range(2):  # adding a month again changes nothing
            add_month({"green": green(spark, green_rows), "yellow": yellow(spark, yellow_rows)}, zones(spark), root, month)
        so_far = so_far[0] + green_rows, so_far[1] + yellow_rows
        staged = models.stage_trips(green(spark, so_far[0]), "green"), models.stage_trips(yellow(spark, so_far[1]), "yellow")
        mart = models.monthly_zone_revenue(models.fact_trips(*staged, models.dim_zones(zones(spark))))
        report = quality_report(project_tests(*staged, zones(spark), mart)).collect()
        expected |= {(month // 100, month % 100, r.test_name, r.model, r.column_name, r.severity, r.n_failures, r.status) for r in report}
    found = results_by_month(spark, root, list(months)).collect()
    assert len(found) == 33 and {tuple(r) for r in found} == expected
    assert len({r.n_failures for r in found}) > 2
