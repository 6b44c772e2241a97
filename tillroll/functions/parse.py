"""Parsing of the raw export's text fields into typed values, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import PARSED_NUMBER

# Field texts that mean "missing" in the export: the empty field and the
# missing-value tokens of common CSV writers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number: optional sign, digits, optional point and digits,
# optionally surrounded by white space.  Group 1 is the number itself.
PLAIN_NUMBER = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

# The two accepted invoice time layouts: yyyy-MM-dd HH:mm:ss and yyyy-MM-dd HH:mm.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def null_if_missing(c: Column) -> Column:
    """The text itself, or null when it is one of the missing-value tokens."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_plain_number(c: Column, dtype: T.DataType = PARSED_NUMBER) -> Column:
    """Exact value of a plain decimal number text, else null ('1,000', '£2.50', '12 pcs')."""
    c = null_if_missing(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.regexp_extract(c, PLAIN_NUMBER, 1).try_cast(dtype))


def parse_timestamp(c: Column) -> Column:
    """Zone-less time of a 'yyyy-MM-dd HH:mm[:ss]' text naming a real calendar time, else null."""
    c = null_if_missing(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast(T.TimestampNTZType()))


def parse_customer_id(c: Column) -> Column:
    """Customer text such as '13085.0' as an integer id truncated toward zero, else null."""
    return parse_plain_number(c, T.DecimalType(38, 6)).try_cast(T.LongType())
