"""Column expressions shared by the models and jobs (all JVM-side, no UDFs)."""

from tripmart.functions.columns import (
    PAYMENT_TYPE_DESCRIPTIONS,
    file_month,
    file_service,
    file_year,
    is_missing,
    key_time_text,
    month_start,
    payment_type_description,
    round_to_integer,
    strict_integer,
    surrogate_key,
    to_money,
)

__all__ = [
    "PAYMENT_TYPE_DESCRIPTIONS",
    "file_month",
    "file_service",
    "file_year",
    "is_missing",
    "key_time_text",
    "month_start",
    "payment_type_description",
    "round_to_integer",
    "strict_integer",
    "surrogate_key",
    "to_money",
]
