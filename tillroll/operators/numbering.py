"""Dense 1..N numbering of rows by a unique integer key, without a single-partition window.

Rows are cut into ranges of the key.  A window numbers rows inside each
range, and the row counts of all earlier ranges (one small row per range) are
added.  The ranges follow the key's percentiles, so one far-off key or a
dense stretch cannot put most rows into one range.  The percentiles are read
first and then fixed in the plan: recomputing a lost partition gives the same
ranges, and the same numbers, unlike sampled range partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1_000


def with_key_range(df: DataFrame, key: str, rows_per_range: int, out: str = "_range") -> DataFrame:
    """Add ``out``: the index of a range of ``key`` with about ``rows_per_range`` rows, ascending with the key.

    Small inputs get up to ``STEPS`` ranges, so that they still spread over every core.
    Between two percentiles ranges are equally wide.  One of them can hold at
    most about a thousandth of all rows, wherever the keys lie.
    """
    steps = [i / STEPS for i in range(STEPS + 1)]
    stats = df.agg(F.count(key).alias("rows"), F.percentile_approx(key, steps).alias("cuts")).first()
    cuts = sorted({float(cut) for cut in stats.cuts or [0]})
    step = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_key", outputCol="_step")
    ranged = step.transform(df.withColumn("_key", F.col(key).cast("double")))
    finer = max(1, -(-stats.rows // (rows_per_range * STEPS)))
    edges = F.array(*map(F.lit, [cuts[0], *cuts, cuts[-1]]))
    low, high = (F.get(edges, F.col("_step").cast("int") + i) for i in (0, 1))
    inner = F.floor((F.col("_key") - low) / F.greatest(high - low, F.lit(1.0)) * finer) if finer > 1 else F.lit(0)
    inner = F.least(F.greatest(inner, F.lit(0)), F.lit(finer - 1))
    return ranged.withColumn(out, (F.col("_step") * finer + inner).cast("long")).drop("_key", "_step")


def number_by_key(
    df: DataFrame, key: str, out: str, start: int | Column = 1, rows_per_range: int = 1_000_000
) -> DataFrame:
    """Add ``out``: ``start`` plus the 0-based position of each row in ascending ``key`` order."""
    ranged = with_key_range(df, key, rows_per_range)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(offsets, "_range")
        .withColumn(out, (start_col + F.col("_offset") + local).cast("long"))
        .drop("_range", "_offset")
    )
