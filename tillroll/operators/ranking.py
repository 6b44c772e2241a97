"""Exact global ranking and equal-count tiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here
rows are range-partitioned on the full sort key, sorted inside each partition
and numbered there; the partition sizes (one small row per partition) are
prefix-summed and added back.  The range-partitioned rows are checkpointed to
the shared checkpoint folder first, so the counting pass and the numbering
pass see the same partitions, and a lost executor recomputes from durable
data rather than from a fresh, differently sampled range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.  ``total_col``, when given, receives the row count N.
    """
    checkpoint_root(df.sparkSession)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay in order.
    ranged = df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order)
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _PART_BITS))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the offset is the number of rows in earlier partitions.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS)
    ranked = ranked.withColumn(rank_col, F.col("_offset") + local + F.lit(1))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total"))
    return ranked.drop("_mid", "_part", "_offset", "_total")


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1..tiles) of a 1-based rank among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more than the rest, as
    SQL NTILE does.
    """
    b = F.floor(total / tiles)
    e = total - b * tiles
    c = e * (b + 1)
    first = F.floor((rank - 1) / (b + 1)) + 1
    rest = e + F.floor((rank - c - 1) / b) + 1
    return F.when(rank <= c, first).otherwise(rest).cast("int")


def global_tile(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    tile_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``tile_col``: the NTILE(tiles) bucket of each row in ``order``."""
    ranked = global_rank(df, order, "_rank", "_n", partitions)
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_rank"), F.col("_n"), tiles)).drop(
        "_rank", "_n"
    )


def rank_within(
    df: DataFrame, group: str, order: Sequence[Column], rank_col: str, total_col: str | None = None
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its ``group``, in ``order``.

    All groups are ranked together, so one group may hold most of the rows.
    ``group`` must not be null.  ``total_col``, when given, receives the
    group's row count.
    """
    ranked = global_rank(df, [F.col(group).asc(), *order], "_overall")
    spans = ranked.groupBy(group).agg(F.min("_overall").alias("_first"), F.count(F.lit(1)).alias("_size"))
    placed = ranked.join(spans, group).withColumn(rank_col, F.col("_overall") - F.col("_first") + 1)
    if total_col:
        placed = placed.withColumn(total_col, F.col("_size"))
    return placed.drop("_overall", "_first", "_size")


def tile_within(df: DataFrame, group: str, order: Sequence[Column], tiles: int, tile_col: str) -> DataFrame:
    """Add ``tile_col``: the NTILE(tiles) bucket of each row within its ``group``."""
    ranked = rank_within(df, group, order, "_rank", "_n")
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_rank"), F.col("_n"), tiles)).drop("_rank", "_n")
