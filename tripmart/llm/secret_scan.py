"""Secret scan with a ledger: each distinct content is scanned once per version of the rules.

Every version of every file is addressed by the SHA-256 of its text.  The
ledger, a Parquet folder, holds the findings of each (content, rules) pair seen
so far.  A scan reads only pairs that the ledger lacks, appends them, and joins
all findings back to every path that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.workspace import fresh_folder


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``length`` characters; ``hint`` is text all of them contain."""

    kind: str
    pattern: str
    length: int
    group: int = 0
    hint: str = ""


# A private key from its first line to its last; without a last line, to the end of its base64 lines.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s++(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]++)*+"
    r"""(?:(?:(?:[\s>#"']|\\[nrt])++[A-Za-z0-9+/]{16,}+|(?:\r?\n|\\n)[\x20\t>#"']*+[A-Za-z0-9+/]++(?==*+(?:[\r\n\\"']|$)))=*+)*+)"""
)

RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 16, hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}", 32),
    Rule("private_key", _PRIVATE_KEY, 1, hint="PRIVATE KEY-----"),
    Rule("repository_token", "gh[opsur]_[A-Za-z0-9]{36,}", 40, hint="gh"),
)

FINDINGS = "array<struct<start: int, rank: int, kind: string, stop: int>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Text that changes whenever a rule does."""
    return repr(rules)


def blob_id(text: Column) -> Column:
    """Address of a text's content; a null text has the content of an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(rank: int, rule: Rule) -> Column:
    """Per match of a rule: characters before it since the last match, its own, and those of its deciding group."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = F.transform(
        F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("gap"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        ),
        lambda m: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.char_length(m["gap"]).alias("gap"),
            F.char_length(m["match"]).alias("long"),
            (F.char_length(m["value"]) >= rule.length).alias("kept"),
        ),
    )
    found = F.contains(text, F.lit(rule.hint)) & F.rlike(text, pattern) if rule.hint else F.rlike(text, pattern)
    return F.when(found, lengths)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of each row (blob, text): rows (blob, findings), those without findings too.

    Matches of one rule don't overlap and are taken from the left; matches that
    are too short still use up their text.  Positions count code points.
    """
    lists = F.array_compact(F.array(*(_matches(rank, rule) for rank, rule in enumerate(rules))))
    matches = blobs.select("blob", F.posexplode_outer(F.flatten(lists)).alias("at", "m")).select("blob", "at", "m.*")
    so_far = Window.partitionBy("blob", "rank").orderBy("at")
    placed = matches.withColumn("stop", F.sum(F.col("gap") + F.coalesce("long", F.lit(0))).over(so_far).cast("int"))
    finding = F.struct((F.col("stop") - F.col("long")).alias("start"), "rank", "kind", "stop")
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("kept"), finding))).alias("findings"))


def scan(
    files: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, ledger: str | None = None
) -> DataFrame:
    """Find secrets in every version of every file; contents that ``ledger`` already holds aren't scanned again.

    Returns one row per input row: ``file`` (a struct of all its columns,
    whatever their names) and ``findings``, an array of (start, rank, kind,
    stop) ordered by start and then by rule, empty if there are none.  ``stop``
    is exclusive.  Null and empty texts have no findings.  ``ledger`` is a
    folder for the Parquet ledger; without one the scan starts a new ledger in
    the session's shared folder.
    """
    spark = files.sparkSession
    ledger = ledger or fresh_folder(spark, "secret-ledger")
    version = F.lit(rules_version(rules))
    schema = f"blob binary, rules string, findings {FINDINGS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    seen = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)
    rows = files.select(
        F.struct(*(files[c] for c in files.columns)).alias("file"), blob_id(files[text_col]).alias("blob"), files[text_col].alias("text")
    )
    unseen = (
        rows.where("text != ''")
        .select("blob", "text")
        .join(seen.select("blob"), "blob", "left_anti")
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
    )
    scan_blobs(unseen, rules).select("blob", version.alias("rules"), "findings").write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == version) & (F.size("findings") > 0))
    none = F.from_json(F.lit("[]"), FINDINGS)
    return rows.select("file", "blob").join(known.dropDuplicates(["blob"]), "blob", "left").select("file", F.coalesce("findings", none).alias("findings"))


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with each finding, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, one: Column) -> Column:
        before = F.substr(text, done["at"] + 1, F.greatest(one["start"] - done["at"], F.lit(0)))
        added = F.when(one["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
        return F.struct(added.alias("out"), F.greatest(done["at"], one["stop"]).alias("at"))

    return F.aggregate(findings, start, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
