"""Monthly files fetched from URLs by the executors, one URL per task at a time.

The driver only holds the list of URLs.  Each task opens its URLs, streams
the lines (gunzipping '.gz' files) and yields them in Arrow batches as
``source_file``, ``line_number`` and ``line``; parsing then happens in Spark
expressions like any other delivered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LINES_SCHEMA = "source_file string, line_number bigint, line string"

# Lines per Arrow batch handed back to Spark.
BATCH_LINES = 65_536


def fetch_lines(urls: DataFrame, max_tasks: int | None = None, batch_lines: int = BATCH_LINES) -> DataFrame:
    """Lines of every file in ``urls`` (columns ``source_file`` and ``url``).

    URLs are range-partitioned into as many partitions as there are URLs (up
    to ``max_tasks``), so each file is fetched once, by its own task, in
    parallel with the others.  The fetch
    function is self-contained, so executors need only the standard library
    and pyarrow.
    """

    def fetch(batches):
        import gzip
        import io
        import urllib.request

        import pyarrow as pa

        def emit(names, numbers, texts):
            return pa.RecordBatch.from_pydict({"source_file": names, "line_number": numbers, "line": texts})

        for batch in batches:
            rows = batch.to_pydict()
            for name, url in zip(rows["source_file"], rows["url"]):
                raw = urllib.request.urlopen(url)
                binary = gzip.GzipFile(fileobj=raw) if url.endswith(".gz") else raw
                names, numbers, texts = [], [], []
                with io.TextIOWrapper(binary, encoding="utf-8", newline="") as stream:
                    for number, text in enumerate(stream, start=1):
                        names.append(name)
                        numbers.append(number)
                        texts.append(text.rstrip("\r\n"))
                        if len(texts) == batch_lines:
                            yield emit(names, numbers, texts)
                            names, numbers, texts = [], [], []
                if texts:
                    yield emit(names, numbers, texts)

    n = urls.count()
    limit = max_tasks or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = urls.select("source_file", "url").repartitionByRange(max(1, min(n, limit)), "url")
    return spread.mapInArrow(fetch, LINES_SCHEMA)
