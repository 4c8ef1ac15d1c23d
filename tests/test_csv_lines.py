"""Parsing delivered CSV lines: header binding, quotes, bad lines and type inference."""

from __future__ import annotations

import csv
import io

import pytest

FHV_HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, line string")


def _brute_force_infer(files):
    def kind(values):
        import re

        if not values:
            return "null"
        if all(re.fullmatch(r"[+-]?\d+", v) for v in values):
            return "bigint"
        if all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in values):
            return "double"
        return "string"

    out = {}
    for name, lines in files.items():
        header = next(csv.reader(io.StringIO(lines[0])))
        rows = [r for r in (next(csv.reader(io.StringIO(line))) for line in lines[1:]) if len(r) == len(header)]
        for i, col in enumerate(header):
            out[(name, col)] = kind([r[i] for r in rows if r[i] != ""])
    return out


def test_files_read_back_as_the_same_numbered_lines(spark, tmp_path):
    import gzip

    from tripmart.sources.csv_files import read_lines

    files = {
        "green_tripdata_2019-01.csv.gz": [FHV_HEADER] + [f"B{i:05d},2019-01-01 00:00:00,,1,2,,B1" for i in range(500)],
        "fhv_tripdata_2019-02.csv": [FHV_HEADER] + [f"B{i:05d},2019-02-01 00:00:00,,,,," for i in range(300)],
    }
    for name, lines in files.items():
        opener = gzip.open if name.endswith(".gz") else open
        with opener(tmp_path / name, "wt") as out:
            out.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.source_file.rsplit("/", 1)[-1], []).append((r.line_number, r.line))
    for name, lines in files.items():
        assert sorted(by_file[name]) == [(i + 1, line) for i, line in enumerate(lines)]
