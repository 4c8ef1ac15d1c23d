"""Each row of a table together with the row that follows it in the order of an id."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_successors(
    docs: DataFrame, id_col: str, text_col: str, prepare: Callable[[str], Any], combine: Callable[[int, Any, Any], tuple], schema: str
) -> DataFrame:
    """Rows ``combine(id, prepare(text), prepare(next text))``; the last id is followed by the first.

    Ids are cut into ranges that start at stored ids.  The row that starts a
    range also goes to the range before it, so every range holds all pairs of
    its own and one shuffle of the texts is enough.  Rows with a null id are
    left out; equal ids follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    rows = docs.where(docs[id_col].isNotNull()).select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(rows.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts))

    @F.pandas_udf("int")
    def between(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy().astype(float), "right"))

    # Cuts are doubles, which round large ids; each range starts at the smallest id stored in it.
    lowest = rows.groupBy(between("id")).agg(F.min("id").alias("id")).collect()
    starts = np.array(sorted(r["id"] for r in lowest) or [0], np.int64)

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), "right") - 1
        first = starts[own] == ids.to_numpy()
        return pd.Series([[k, (k - 1) % len(starts)] if f else [k] for k, f in zip(own.tolist(), first.tolist())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for part, borrowed, row_id, text in zip(*(batch.column(k) for k in range(4))):
                part, borrowed, row_id = part.as_py(), borrowed.as_py(), row_id.as_py()
                if borrowed and last and (last[0] != part or last[1]):
                    continue
                made = prepare(text.as_py())
                if last and last[0] == part and not last[1]:
                    out.append(combine(last[2], last[3], made))
                last = (part, borrowed, row_id, made)
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))), schema=kinds)

    placed = (
        rows.select(F.posexplode(ranges("id")).alias("borrowed", "part"), "id", "text")
        .select("part", (F.col("borrowed") == 1).alias("borrowed"), "id", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "borrowed", "id")
    )
    empty = spark.createDataFrame([], schema)
    names = empty.columns
    types = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    kinds = pa.schema([(name, types[kind]) for name, kind in empty.dtypes])
    return placed.mapInArrow(run, schema)
