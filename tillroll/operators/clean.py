"""Cleaning of raw invoice lines: token nulling, type coercion, validity and derived columns.

Everything here is a narrow projection or filter: no shuffle, fused into the
scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parse import (
    null_if_missing,
    parse_customer_id,
    parse_plain_number,
    parse_timestamp,
)
from tillroll.schema import MONEY

# Standard names of the eight exported fields, in file column order.
RAW_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


def standardize_raw(raw: DataFrame) -> DataFrame:
    """Name the source position ``line_seq`` and the eight fields by position, all as text."""
    cols = raw.columns
    return raw.select(
        raw[cols[0]].cast("long").alias("line_seq"),
        *[raw[c].cast("string").alias(n) for c, n in zip(cols[1:9], RAW_FIELDS)],
    )


def coerce_types(raw: DataFrame) -> DataFrame:
    """Null missing-value tokens; parse quantity, price and date; pass the rest through as text."""
    return raw.select(
        "line_seq",
        null_if_missing(F.col("invoice_no")).alias("invoice_no"),
        null_if_missing(F.col("stock_code")).alias("stock_code"),
        null_if_missing(F.col("description")).alias("description"),
        parse_plain_number(F.col("quantity")).alias("quantity"),
        parse_timestamp(F.col("invoice_date")).alias("invoice_date"),
        parse_plain_number(F.col("unit_price")).alias("unit_price"),
        null_if_missing(F.col("customer_id")).alias("customer_id"),
        null_if_missing(F.col("country")).alias("country"),
    )


def drop_invalid_lines(coerced: DataFrame) -> DataFrame:
    """Keep lines whose quantity, price and date all parsed; no other field is checked."""
    return coerced.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("invoice_date").isNotNull()
    )


def line_total(quantity, unit_price):
    """Exact quantity x price, rounded half away from zero to cents; null if too large to store."""
    return F.round(quantity * unit_price, 2).try_cast(MONEY)


def add_line_total(valid: DataFrame) -> DataFrame:
    return valid.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))


def cancellation_flag(invoice_no):
    """1 when the invoice text starts with upper-case 'C', else 0 (null text gives 0)."""
    return F.coalesce(invoice_no.startswith("C"), F.lit(False)).cast(T.IntegerType())


def flag_cancellations(valid: DataFrame) -> DataFrame:
    return valid.withColumn("is_cancelled", cancellation_flag(F.col("invoice_no")))


def parse_customer_ids(raw: DataFrame) -> DataFrame:
    """Replace the customer text with its integer id (null for guests and junk)."""
    return raw.withColumn("customer_id", parse_customer_id(F.col("customer_id")))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Standardized raw lines to typed valid lines, with the derived columns every builder uses.

    Columns: line_seq, invoice_no, stock_code, description, quantity,
    invoice_date, unit_price, customer_id (BIGINT), country, line_total,
    is_cancelled.
    """
    valid = drop_invalid_lines(coerce_types(raw))
    return flag_cancellations(add_line_total(parse_customer_ids(valid)))


# Reference SQL (DuckDB) over a view raw_lines(line_seq, invoice, stock_code,
# description, quantity, invoice_date, price, customer_id, country).
def _sql_text(col: str) -> str:
    from tillroll.functions.parse import MISSING_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _sql_number(col: str, dtype: str = "DECIMAL(18,6)") -> str:
    text = _sql_text(col)
    pattern = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS {dtype}) END"


def _sql_time(col: str) -> str:
    text = _sql_text(col)
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


COERCE_TYPES_SQL = f"""
SELECT line_seq, {_sql_text("invoice")} AS invoice_no, {_sql_text("stock_code")} AS stock_code,
       {_sql_text("description")} AS description, {_sql_number("quantity")} AS quantity,
       {_sql_time("invoice_date")} AS invoice_date, {_sql_number("price")} AS unit_price,
       {_sql_text("customer_id")} AS customer_id, {_sql_text("country")} AS country
FROM raw_lines
"""

DROP_INVALID_LINES_SQL = f"""
SELECT * FROM ({COERCE_TYPES_SQL})
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND invoice_date IS NOT NULL
"""

PARSE_CUSTOMER_IDS_SQL = f"""
SELECT line_seq, TRY_CAST(trunc({_sql_number("customer_id", "DECIMAL(38,6)")}) AS BIGINT) AS customer_id
FROM raw_lines
"""

# Valid lines with parsed customer id, line total and cancel flag, as the builders use them.
VALID_LINES_SQL = f"""(SELECT v.line_seq, v.invoice_no, v.stock_code, v.description, v.quantity, v.invoice_date,
        v.unit_price, TRY_CAST(trunc({_sql_number("v.customer_id", "DECIMAL(38,6)")}) AS BIGINT) AS customer_id,
        v.country, CAST(round(v.quantity * v.unit_price, 2) AS DECIMAL(10,2)) AS line_total,
        CASE WHEN starts_with(v.invoice_no, 'C') THEN 1 ELSE 0 END AS is_cancelled
    FROM ({DROP_INVALID_LINES_SQL}) v)"""

ADD_LINE_TOTAL_SQL = f"SELECT line_seq, line_total FROM {VALID_LINES_SQL}"

FLAG_CANCELLATIONS_SQL = f"SELECT line_seq, CAST(is_cancelled AS INTEGER) AS is_cancelled FROM {VALID_LINES_SQL}"
