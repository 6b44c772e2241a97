"""Connected components of a graph held in a DataFrame, by alternating star contraction.

Every step rewires edges towards the smallest node in reach, so long chains
shorten fast and a node with many neighbours is only ever pre-aggregated,
never gathered.  Each step's edges are written to the shared checkpoint
folder: a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node of ``edges`` (``a``, ``b``: long).

    A component is named by its smallest node.  Edges from a node to itself,
    repeated edges and edges with a null end add nothing.
    """
    spark = edges.sparkSession
    now = _stored(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    seen = None
    while (state := _fingerprint(now)) != seen:
        seen = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = _stored(spark, small.union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
    centres = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _stored(spark, df: DataFrame) -> DataFrame:
    path = fresh_dir(spark, "components")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them: equal only when a step changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
