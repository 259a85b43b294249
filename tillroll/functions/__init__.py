"""Column expressions: parsing, null handling, exact money arithmetic, keys."""

from tillroll.functions.columns import (
    INVOICE_DATE_PATTERN,
    NA_TOKEN,
    clean_string,
    ensure_timestamp_ntz,
    exact_mean_rounded,
    exact_money,
    exact_sum_rounded,
    invoice_time_unparseable,
    nan_to_null,
    nanos_to_micros_ntz,
    parse_invoice_time,
    round_money,
    surrogate_key,
    token_to_null,
)

__all__ = [
    "INVOICE_DATE_PATTERN",
    "NA_TOKEN",
    "clean_string",
    "ensure_timestamp_ntz",
    "exact_mean_rounded",
    "exact_money",
    "exact_sum_rounded",
    "invoice_time_unparseable",
    "nan_to_null",
    "nanos_to_micros_ntz",
    "parse_invoice_time",
    "round_money",
    "surrogate_key",
    "token_to_null",
]
