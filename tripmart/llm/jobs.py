"""Jobs over the stored corpus tables: each takes (spark, tables_dir) and returns one row per result.

They apply the operators of this package with production settings and reduce
texts and token ids to digests and counts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import fingerprints, language_id, license_scan, segmentation, toxicity
from tripmart.llm.decontamination import contamination
from tripmart.llm.ngram_join import similar_documents
from tripmart.llm.packing import pack
from tripmart.llm.ranked_search import ranked
from tripmart.llm.secret_scan import scan
from tripmart.llm.substring_dedup import remove_repeats
from tripmart.llm.successors import with_successors
from tripmart.llm.vector_search import nearest
from tripmart.llm.whitening import whiten
from tripmart.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training, by a checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document, with the share of the template matched and where."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_scan.licenses(F.col("text")).alias("notices"))
    return found.select("doc_id", F.size("notices").alias("n_notices"), "notices")


def ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 on three-word shingles."""
    found = similar_documents(read_table(spark, tables_dir, "documents"), shingle_words=3, threshold="0.9")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind and listed as kind:start:end."""
    found = scan(read_table(spark, tables_dir, "documents"))
    base = ("assign", "access", "hex")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("file.doc_id").alias("doc_id"),
        *map(count, base),
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last quarter comes from the next document."""

    def prepare(text: str) -> tuple[str, str]:
        return text, fingerprints.fingerprint(text)

    def combine(doc_id: int, one: tuple[str, str], following: tuple[str, str]) -> tuple:
        text, own = one
        changed = len(text) // 4
        edited = text[: len(text) - changed] + following[0][:changed]
        other = fingerprints.fingerprint(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, own, other, fingerprints.containment(own, other), fingerprints.containment(own, following[1])

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successors(read_table(spark, tables_dir, "documents"), "doc_id", "text", prepare, combine, columns)


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """Every vector's components as whole 256ths; null if one is null or not finite."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return vectors.select("vec_id", F.when(usable, whole).alias("whole"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product of whole numbers, of every fiftieth one."""
    rows = _whole_vectors(read_table(spark, tables_dir, "embeddings"))
    found = nearest(rows, "vec_id", "whole", F.col("vec_id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def piece_segmentations(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` best segmentations of every document into pieces, the best one's lead, and whether they decode to the text."""
    model = vocabulary("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    scores = segmentation.piece_scores(model, docs)
    found = docs.select("doc_id", segmentation.segmented(model, F.col("text"), scores, n).alias("best"))
    return found.select(
        "doc_id",
        (F.octet_length("best.ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("best.ids").alias("ids_crc32"),
        "best.score",
        "best.lead",
        F.col("best.exact").alias("round_trip"),
        F.transform(
            "best.others",
            lambda o: F.struct(
                (F.octet_length(o["ids"]) / 4).cast("long").alias("n_pieces"),
                F.crc32(o["ids"]).alias("ids_crc32"),
                o["score"].alias("score"),
                o["exact"].alias("round_trip"),
            ),
        ).alias("next_best"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024."""
    pieces = pack(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "document.doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _held_out("doc_id", 4, 2)
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> toxicity.ToxicityModel:
    """Train on the documents whose labels aren't held out; about ``per_class`` of each label are looked up."""
    usable = labels.where(~_held_out("doc_id", 5, 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = dict(usable.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / counts.get(1, 1))).otherwise(min(1.0, per_class / counts.get(0, 1)))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), per_class=per_class)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", _held_out("doc_id", 5, 0).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document left after repeated 50-word passages are gone."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and which items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.coalesce(F.col("items").cast("array<string>"), F.array().cast("array<string>")))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four main components, each scaled to unit variance.

    ``deviation`` is null where it exceeds a long.
    """
    found = whiten(_whole_vectors(read_table(spark, tables_dir, "embeddings")), "vec_id", "whole")
    deviation = F.col("deviation").try_cast("long").alias("deviation")
    return found.select(F.col("id").alias("vec_id"), "component", "n", deviation, "whitened", "explained", "identity_error")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    found = ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
