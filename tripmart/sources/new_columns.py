"""Delivered CSV files with columns that nobody declared.

Vendors add columns over time.  The declared ones decide which lines are good, as
for any other file.  Each new column is first read as text and then takes the
narrowest type that all its values fit, decided over all files at once, so the
order in which files arrive changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import BIGINT, DOUBLE, SERVICE_COLUMNS, STRING, TIMESTAMP
from tripmart.sources.csv_lines import DECIMAL_FIELD, SIGNED_DIGITS, TIME_FIELD, file_headers, files_of, parse_lines


def undeclared_names(lines: DataFrame, service: str) -> list[str]:
    """Lower-cased header names in a service's files beyond its declared columns, in alphabetical order."""
    names = file_headers(files_of(lines, service)).select(F.explode("_header").alias("name")).distinct()
    declared = [name.lower() for name, _ in SERVICE_COLUMNS[service]]
    return sorted(r.name for r in names.where(~F.col("name").isin(*declared, "")).collect())


def _fits(text: Column) -> dict[str, Column]:
    """Whether a field's text fits each type, the narrowest first; NULL for a missing one."""
    fits = {
        BIGINT: text.rlike(SIGNED_DIGITS) & text.try_cast(BIGINT).isNotNull(),
        DOUBLE: text.rlike(DECIMAL_FIELD) & text.try_cast(DOUBLE).isNotNull(),
        TIMESTAMP: text.rlike(TIME_FIELD) & text.try_cast(TIMESTAMP).isNotNull(),
    }
    return {kind: F.when(text.isNotNull(), fit) for kind, fit in fits.items()}


def narrowest_types(rows: DataFrame, names: list[str]) -> dict[str, str]:
    """The narrowest type that all values of each text column fit; text if there are none."""
    if not names:
        return {}
    checks = [F.bool_and(fits).alias(f"{place}_{kind}") for place, name in enumerate(names) for kind, fits in _fits(F.col(f"`{name}`")).items()]
    found = rows.agg(*checks).first()
    return {
        name: next((kind for kind in (BIGINT, DOUBLE, TIMESTAMP) if found[f"{place}_{kind}"]), STRING) for place, name in enumerate(names)
    }


def read_all_columns(lines: DataFrame, service: str) -> tuple[DataFrame, dict[str, str]]:
    """Good lines of a service's files with every column they have, and the new columns' types.

    Rows hold ``source_file``, ``line_number``, the declared columns and the new
    ones, which are NULL where a file lacks them or a field is empty.
    """
    declared = SERVICE_COLUMNS[service]
    names = undeclared_names(lines, service)
    good = parse_lines(files_of(lines, service), [*declared, *((name, STRING) for name in names)]).where("is_good").drop("line", "is_good")
    types = narrowest_types(good, names)
    return good.withColumns({name: F.col(f"`{name}`").try_cast(kind) for name, kind in types.items()}), types
