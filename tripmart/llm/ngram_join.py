"""Exact Jaccard join of texts on word shingles, by prefixes of grouped documents.

Two sets with a Jaccard similarity of at least t share an element among the
first ``n - ceil(t * n) + 1`` elements of each, whatever order all elements
follow.  The order here puts rare shingles first, so the prefix of a document
without copies holds only shingles of its own and meets nothing.

1. Documents with equal shingle sets become one class.
2. A fixed share of all shingles (by hash) is counted over the corpus; they
   come first in the order, the rarest before the others.
3. Classes with the same prefix and size become one group.  Groups that share
   a prefix shingle are candidates unless their sizes rule a link out.
4. Candidate groups expand to their classes, whose whole sets are compared.

Candidates stay as sets of neighbours and are never listed as pairs: a
thousand near copies yield a thousand rows, not half a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.store import Stored
from tripmart.llm.words import binary, mixed, slices, span_hashes, split_words, window_hashes

# Shingles that one comparison task holds at once; larger candidate sets are compared block by block.
BLOCK_SHINGLES = 4_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text (an array from ``binary``) the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    for start, stop in slices(column):
        words = split_words(column[start:stop], lower=True)
        shingles = window_hashes(words.hashes, size)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                yield np.unique(shingles[a : b - size + 1])
            else:
                yield span_hashes(words.hashes, np.array([a]), np.array([b]))[: b - a]


def _first_part(threshold: Fraction) -> int:
    """Hashes below this one are counted over the corpus: a fixed share of all, large enough to fill most prefixes."""
    return min(int(min(Fraction(1), Fraction(5, 2) * (1 - threshold)) * 2**64), 2**64 - 1)


def _describe(size: int, threshold: Fraction):
    """Arrow function: id and text to id, set size, set digest and the shingles that may be in the prefix."""
    first_part = np.uint64(_first_part(threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists = [], []
            for shingles in shingle_sets(binary(batch.column(1)), size):
                n = len(shingles)
                prefix = n + -(-n * threshold.numerator // threshold.denominator) * -1 + 1 if n else 0
                counted = int(np.searchsorted(shingles, first_part))
                rows.append(
                    (n, mixed(shingles).sum(dtype=np.uint64), mixed(~shingles).sum(dtype=np.uint64), counted)
                )
                lists.append(shingles[: max(prefix, counted)].view(np.int64))
            table = np.array(rows, np.uint64).reshape(-1, 4).view(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
            flat = np.concatenate(lists) if lists else np.zeros(0, np.int64)
            yield pa.record_batch(
                [
                    batch.column(0).cast(pa.int64()),
                    *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(4)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["id", "n", "digest", "digest2", "counted", "shingles"],
            )

    return run


def _compare(size: int, threshold: Fraction):
    """Arrow function: rows (cell, id, text) sorted by cell to the links (a, b) that hold each cell's components together."""
    up, down = threshold.numerator, threshold.denominator

    def linked(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(x) for x in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        at = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        marked = np.zeros(int(flat.max()) + 1, np.int32)
        rest = np.argsort(np.array(ids), kind="stable")
        spans = [flat[a : a + n] for a, n in zip(at, sizes)]
        queue: list[int] = []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
                root = queue[0]
                joined = np.concatenate([spans[i] for i in rest]) if len(rest) else flat[:0]
                members = rest
            one = queue.pop()
            if not len(rest):
                break
            if len(members) > 2 * len(rest):
                members = rest
                joined = np.concatenate([spans[i] for i in rest])
            marked[spans[one]] = 1
            starts = np.concatenate(([0], np.cumsum(sizes[members])[:-1]))
            common = np.add.reduceat(marked[joined], starts)
            marked[spans[one]] = 0
            near = members[common * down >= (sizes[members] + sizes[one] - common) * up]
            near = near[np.isin(near, rest, assume_unique=True)]
            if len(near):
                rest = rest[~np.isin(rest, near, assume_unique=True)]
                queue.extend(near.tolist())
                for i in near:
                    yield ids[root], ids[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def out() -> pa.RecordBatch:
            pairs = np.array(list(linked(ids, sets)) if len(ids) > 1 else [], np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for key, row_id, shingles in zip(keys, batch.column(3).to_pylist(), shingle_sets(binary(batch.column(4)), size)):
                if key != cell:
                    if len(ids) > 1:
                        yield out()
                    cell, ids, sets = key, [], []
                ids.append(row_id)
                sets.append(shingles)
        yield out()

    return run


def _candidates(classes: DataFrame, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """Groups of classes (id, grp, n), and the shingles by which similar groups meet (grp, n, shingle)."""
    # Half a digest tells texts of one id and size apart, and keeps the many rows small.
    listed = classes.select("id", "n", "counted", F.hash("digest", "digest2").alias("mark"), F.explode("shingles").alias("shingle"))
    counts = listed.withColumn("df", F.count("*").over(Window.partitionBy("shingle")))
    # Stored hashes are signed; flipping the top bit restores their unsigned order.
    flip = -(1 << 63)
    late = F.col("shingle").bitwiseXOR(F.lit(flip)) >= F.lit(_first_part(threshold) + flip)
    shared = F.struct(late.alias("late"), F.when(late, 0).otherwise(F.col("df")).alias("df"), "shingle")
    # A shingle that no other class has only takes up a place in the prefix, so it is subtracted and never shuffled again.
    own = F.col("counted") - F.size(F.filter("shared", lambda x: ~x["late"]))
    prefix = F.col("n") - F.ceil(F.col("n") * threshold.numerator / threshold.denominator) + 1
    prefixes = (
        counts.where("df > 1")
        .groupBy("id", "n", "counted", "mark")
        .agg(F.collect_list(shared).alias("shared"))
        .select("id", "n", F.slice(F.array_sort("shared"), F.lit(1), F.greatest(prefix - own, F.lit(0)).cast("int")).shingle.alias("shingles"))
        .where(F.size("shingles") > 0)
    )
    prefixes = Stored(
        prefixes.withColumn("grp", F.min("id").over(Window.partitionBy("n", F.xxhash64("shingles"), F.hash("shingles")))),
        "prefixes",
    ).df
    postings = prefixes.where("id = grp").select("grp", "n", F.explode("shingles").alias("shingle"))
    return prefixes.select("id", "grp", "n"), postings


def _group_links(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Link each group to the first one of its run: groups with a shingle in common whose sizes follow closely enough."""
    by_size = Window.partitionBy("shingle").orderBy("n", "grp")
    before = F.lag("n").over(by_size)
    gap = F.coalesce(F.col("n") * threshold.numerator > before * threshold.denominator, F.lit(False))
    # A similar pair's sizes lie within the threshold, and so do those of all groups between them.
    # Both windows look only backwards, so a shingle of very many groups passes through without being gathered.
    runs = postings.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(by_size))
    first = F.first("grp").over(Window.partitionBy("shingle", "run").orderBy("n", "grp"))
    return runs.select(first.alias("a"), F.col("grp").alias("b")).where("a != b").distinct()


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold: str = "0.8"
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``threshold`` on their word shingles.

    Returns one row per input row: ``id`` (long), ``n_shingles`` (distinct
    shingles) and ``component`` (smallest id reachable by links).  Words split
    at ASCII white space, A-Z count as a-z.  Null and blank texts have no
    shingles and are linked with nothing, not even each other.  A text of fewer
    words than a shingle is one shingle.  Rows with a null id come back with a
    null component.  Rows that share an id count as separate texts of one node.
    """
    part = Fraction(threshold)
    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n long, digest long, digest2 long, counted long, shingles array<long>"
    described = Stored(columns.mapInArrow(_describe(shingle_words, part), schema), "shingles")
    rows = Stored(described.df.select("id", "n", "digest", "digest2"), "sets").df
    classes = described.df.where("n > 0 AND id IS NOT NULL").groupBy("n", "digest", "digest2").agg(
        F.min("id").alias("id"), F.first("counted").alias("counted"), F.first("shingles").alias("shingles")
    )
    groups, postings = _candidates(classes, part)
    described.drop()
    sets = components(_group_links(postings, part))
    members = (
        groups.join(sets, F.col("grp") == F.col("node"), "left")
        .select("id", "n", F.coalesce("component", "grp").alias("cell"))
    )
    totals = members.groupBy("cell").agg(F.sum("n").alias("total"), F.count("*").alias("ids")).where("ids > 1")
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE filter(sequence(0, blocks - 1), x -> x != own) END"))
    placed = (
        members.join(totals.select("cell", blocks.alias("blocks")), "cell")
        .withColumn("own", own)
        .withColumn("other", other)
        .select("id", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    links = (
        columns.join(placed, "id")
        .select("cell", "i", "j", "id", "text")
        .repartition("cell", "i", "j")
        .sortWithinPartitions("cell", "i", "j")
        .mapInArrow(_compare(shingle_words, part), "a long, b long")
    )
    known = rows.where("n > 0 AND id IS NOT NULL")
    same = known.join(known.groupBy("n", "digest", "digest2").agg(F.min("id").alias("first_id")), ["n", "digest", "digest2"])
    found = components(links.union(same.where("id != first_id").select("first_id", "id")))
    return rows.select("id", F.col("n").alias("n_shingles")).join(found, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
