"""Prepare a text corpus for training: from stored documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.jobs import toxicity_model, vocabulary
from tripmart.llm.ngram_join import similar_documents
from tripmart.llm.packing import pack
from tripmart.llm.secret_scan import redacted, scan
from tripmart.llm.store import Stored
from tripmart.llm.substring_dedup import remove_repeats
from tripmart.llm.toxicity import toxicity
from tripmart.sources.tables import read_table


def _with_text(row: str, columns: list[str], text: Column) -> list[Column]:
    """The columns of the struct ``row`` in their order, with a new text and its length."""
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [changed.get(name, F.col(f"{row}.`{name}`")).alias(name) for name in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is under 0.5."""
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group linked by a similarity of 0.8 on five-word shingles.

    Rows that share the first id stay once per distinct text.  Rows with a null
    id have no place in a group; they too stay once per distinct text.
    """
    found = similar_documents(docs)
    firsts = found.where("id = component").groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("_texts"))
    kept = docs.join(firsts, "doc_id").select(*docs.columns, "_texts")
    unnamed = docs.where("doc_id IS NULL").dropDuplicates(["text"])
    # Few ids repeat, so only their texts are compared.
    repeated = kept.where("_texts > 1").dropDuplicates(["doc_id", "text"])
    return kept.where("_texts = 1").union(repeated).drop("_texts").unionByName(unnamed)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents left without a word go.

    The rest of a text keeps its line breaks and indentation.
    """
    cut = remove_repeats(docs, layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    return cut.where("n_removed = 0 OR n_removed < n_words").select(_with_text("document", docs.columns, text))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each secret in a text by a mark."""
    text = F.when(F.size("findings") > 0, redacted(F.col("file.text"), F.col("findings"))).otherwise(F.col("file.text"))
    return scan(docs).select(_with_text("file", docs.columns, text))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences; one row per piece, with its token ids.

    A control token that a document spells out stays ordinary text, so no text can end a document early.
    """
    pieces = pack(docs, vocabulary("byte_bpe_50k.tiktoken"), control=False)
    return pieces.select("document.doc_id", "start", "ids", "document_tokens", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = Stored(stage(spark, docs, tables_dir), f"corpus-{name}").df
    return docs
