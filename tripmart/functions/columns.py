"""Scalar column functions: casts, keys, decoding and file-name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import MONEY_TYPE

# Payment type codes of a trip record and their names; other codes have none.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Monthly file names look like '<service>_tripdata_<yyyy>-<mm>.csv.gz'.
_FILE_NAME = r"([A-Za-z]+)_tripdata_(\d{4})-(\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_type_description(code: Column | str) -> Column:
    """Name of a payment type code; NULL for unknown codes and NULL."""
    code = _col(code)
    expr = None
    for value, name in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = (F.when if expr is None else expr.when)(code == value, F.lit(name))
    return expr


def key_time_text(ts: Column | str) -> Column:
    """A wall-clock time as 'YYYY-MM-DD HH:MM:SS+00', the text keys are hashed from.

    Casting a zone-less timestamp to text never depends on the session time
    zone; fractions of a second are cut off.
    """
    return F.concat(F.substring(_col(ts).cast("string"), 1, 19), F.lit("+00"))


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts as ''."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def to_money(c: Column | str) -> Column:
    """Exact decimal with 9 places, for money and distance."""
    return _col(c).cast(MONEY_TYPE)


def is_missing(c: Column | str) -> Column:
    """True for NULL and for floating NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def round_to_integer(c: Column | str) -> Column:
    """Round a number half away from zero to bigint; NULL and NaN give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), F.round(c.cast(MONEY_TYPE))).cast("bigint")


def strict_integer(c: Column | str, name: str) -> Column:
    """A whole float as bigint; NULL and NaN give NULL; a fraction fails the job."""
    c = _col(c)
    return (
        F.when(is_missing(c), F.lit(None).cast("bigint"))
        .when(
            c != F.floor(c),
            F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), c.cast("string"))),
        )
        .otherwise(c.cast(MONEY_TYPE).cast("bigint"))
    )


def month_start(ts: Column | str) -> Column:
    """First instant of the month of a wall-clock time, as timestamp_ntz."""
    return F.trunc(_col(ts), "month").cast("timestamp_ntz")


def file_service(source_file: Column | str) -> Column:
    """Service named in a monthly file name, e.g. 'yellow'."""
    return F.regexp_extract(_col(source_file), _FILE_NAME, 1)


def file_year(source_file: Column | str) -> Column:
    """Year named in a monthly file name, as int; NULL when the name has none."""
    return F.regexp_extract(_col(source_file), _FILE_NAME, 2).try_cast("int")


def file_month(source_file: Column | str) -> Column:
    """Month named in a monthly file name, as int; NULL when the name has none."""
    return F.regexp_extract(_col(source_file), _FILE_NAME, 3).try_cast("int")
