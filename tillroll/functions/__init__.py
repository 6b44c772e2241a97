"""Column expressions shared by the loaders and reports."""

from tillroll.functions.exact import exact_ratio, ratio_sql
from tillroll.functions.parse import (
    MISSING_TOKENS,
    null_if_missing,
    parse_customer_id,
    parse_plain_number,
    parse_timestamp,
)
from tillroll.functions.text import fold, month_label

__all__ = [
    "MISSING_TOKENS",
    "exact_ratio",
    "fold",
    "month_label",
    "null_if_missing",
    "parse_customer_id",
    "parse_plain_number",
    "parse_timestamp",
    "ratio_sql",
]
