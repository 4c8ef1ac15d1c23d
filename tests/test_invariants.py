"""Invariants across jobs: counts that must agree and layouts that must give the same answer."""

from __future__ import annotations

from tripmart.plans.questions import distinct_values
from tripmart.sinks.tables import replace_table
from tripmart.sources.tables import FHV, read_table
from tripmart.tasks import lake, questions
from tripmart.workspace import fresh_database


def test_staged_for_hire_count_equals_raw_count(spark, odd_tables):
    raw = questions.fhv_count(spark, odd_tables).first()[0]
    staged = questions.stg_fhv_count(spark, odd_tables).first()[0]
    assert raw == staged == read_table(spark, odd_tables, FHV).count()


def test_every_layout_gives_the_same_bases(spark, odd_tables):
    db = fresh_database(spark)
    external = lake.external_fhv_table(spark, odd_tables, db)
    plain = replace_table(read_table(spark, odd_tables, FHV), f"{db}.plain")
    by_day = lake.day_clustered_table(spark, odd_tables, db)

    def bases(df):
        return sorted((r[0] is None, r[0] or "") for r in distinct_values(df, "Affiliated_base_number").collect())

    assert bases(external) == bases(plain) == bases(by_day)
    march = [
        sorted((r[0] is None, r[0] or "") for r in lake.bases_in_range(t, lake.RANGE_START, lake.RANGE_END).collect())
        for t in (plain.withColumn("pickup_date", plain.pickup_datetime.cast("date")), by_day)
    ]
    assert march[0] == march[1]
