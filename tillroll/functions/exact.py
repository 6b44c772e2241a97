"""Exact ratios rounded half away from zero.

Spark's decimal division keeps only six fractional digits, so rounding its
quotient can round twice (100 / 20001 would give 0.01, not 0.00).  These
helpers scale both operands to integers and round with integral division,
which is exact for decimal inputs of at most ``scale_in`` places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def _as_integer(c: Column, scale_in: int) -> Column:
    return (c.cast(T.DecimalType(38, scale_in)) * F.lit(10**scale_in)).cast(_INT)


def exact_ratio(
    numerator: Column,
    denominator: Column,
    places: int = 2,
    multiplier: int = 1,
    scale_in: int = 2,
    precision: int = 20,
) -> Column:
    """``round(numerator * multiplier / denominator, places)``, half away from zero.

    Null when either side is null or the denominator is zero.  Inputs are
    integers or decimals with at most ``scale_in`` fractional digits.
    """
    n = (_as_integer(numerator, scale_in) * F.lit(multiplier * 10**places)).cast(_INT)
    d = F.nullif(_as_integer(denominator, scale_in), F.lit(0).cast(_INT))
    two_n_plus_d = (F.abs(n) * F.lit(2) + F.abs(d)).cast(_INT)
    two_d = (F.abs(d) * F.lit(2)).cast(_INT)
    # div is integral division: exact, whatever the size of the operands.
    quotient = F.call_function("div", two_n_plus_d, two_d)
    signed = quotient * F.signum(n).cast("long") * F.signum(d).cast("long")
    scaled = signed.cast(_INT) / F.lit(10**places).cast(_INT)
    return scaled.cast(T.DecimalType(precision, places))


def ratio_sql(numerator: str, denominator: str, places: int = 2, multiplier: int = 1) -> str:
    """DuckDB text of the same exact ratio, for reference queries."""
    n = f"(CAST(({numerator}) * 100 AS HUGEINT) * {multiplier * 10**places})"
    d = f"NULLIF(CAST(({denominator}) * 100 AS HUGEINT), 0)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"CAST(sign({n}) * sign({d}) * {q} / {10**places} AS DECIMAL(20,{places}))"
