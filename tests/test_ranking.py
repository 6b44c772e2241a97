"""Distributed rank and NTILE against Spark's single-partition window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio
from tillroll.operators.numbering import STEPS, number_by_key, with_key_range
from tillroll.operators.ranking import global_rank, global_tile


@pytest.mark.parametrize("rows", [0, 1, 4, 5, 7, 1001])
@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_and_tiles_match_window_functions(spark, rows, partitions):
    # Heavily tied values: one value holds most rows.
    df = spark.range(rows).select(
        F.col("id"), F.when(F.col("id") % 10 < 7, F.lit(5)).otherwise(F.col("id") % 13).cast("decimal(20,2)").alias("v")
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    w = Window.orderBy(*order)
    expected = df.select("id", F.row_number().over(w).alias("r"), F.ntile(5).over(w).alias("t5"),
                         F.ntile(10).over(w).alias("t10"))
    ranked = global_rank(df, order, "r", partitions=partitions)
    tiled5 = global_tile(df, order, 5, "t5", partitions=partitions)
    tiled10 = global_tile(df, order, 10, "t10", partitions=partitions)
    got = ranked.select("id", "r").join(tiled5.select("id", "t5"), "id").join(tiled10.select("id", "t10"), "id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_numbering_by_sparse_key(spark):
    df = spark.range(500).select((F.col("id") * F.col("id") + 7).alias("seq")).repartition(6)
    numbered = number_by_key(df, "seq", "n", start=10, rows_per_range=37)
    got = [r["n"] for r in numbered.orderBy("seq").collect()]
    assert got == list(range(10, 510))


def test_far_off_keys_leave_ranges_small(spark):
    near = spark.range(20_000).select(F.col("id").alias("seq"))
    df = near.union(spark.createDataFrame([(-(2**62),), (2**62,), (2**62 + 1,)], "seq long"))
    for rows_per_range in (5, 1_000_000):
        sizes = with_key_range(df, "seq", rows_per_range).groupBy("_range").count()
        assert sizes.agg(F.max("count")).first()[0] <= 3 * 20_000 / STEPS
        numbered = number_by_key(df, "seq", "n", rows_per_range=rows_per_range)
        assert [r.n for r in numbered.orderBy("seq").collect()] == list(range(1, 20_004))


def test_exact_ratio_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(100, 20001), (1, 8), (-1, 8), (5, 0), (2, 3), (1, 200), (-1, 200)], "a long, b long"
    )
    got = [r[0] for r in df.select(exact_ratio(F.col("a"), F.col("b"))).collect()]
    from decimal import Decimal

    assert got == [Decimal("0.00"), Decimal("0.13"), Decimal("-0.13"), None, Decimal("0.67"),
                   Decimal("0.01"), Decimal("-0.01")]


def test_rank_with_adaptive_partition_merging(spark):
    df = spark.range(1001).select("id", (F.col("id") % 3).alias("v"))
    order = [F.col("v").asc(), F.col("id").desc()]
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = global_tile(global_rank(df, order, "r"), order, 10, "t").select("id", "r", "t")
        expected = df.select(
            "id", F.row_number().over(Window.orderBy(*order)).alias("r"), F.ntile(10).over(Window.orderBy(*order)).alias("t")
        )
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
