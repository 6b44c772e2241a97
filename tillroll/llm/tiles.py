"""All pairs inside groups of any size, as square tiles that each fit in one task.

A group of n rows is cut into about n / ROWS blocks by a hash of the row key.
Every pair of blocks is one tile, so a large group spreads over many tasks
and no task holds more than two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 128


def tile_rows(members: DataFrame, group: str, size: str, key: str) -> DataFrame:
    """Copy each row to the tiles it takes part in and bring each tile's rows together.

    Adds ``tile`` (the tile's hash), ``side`` (0 or 1: which of the two blocks)
    and ``square`` (both blocks are the same one).
    """
    blocks = F.ceil(F.col(size) / ROWS).cast("int")
    other = F.col("_other")
    mine = F.col("_block")
    return (
        members.withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile", F.xxhash64(group, F.least(mine, other), F.greatest(mine, other)))
        .withColumn("side", (mine > other).cast("int"))
        .withColumn("square", mine == other)
        .drop("_blocks", "_block", "_other")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile at a time, from batches that are sorted by ``tile``."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        tiles = table["tile"].to_numpy()
        if not len(tiles):
            continue
        cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
        for start, end in zip(cuts, cuts[1:]):
            if tiles[start] != last and held:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            last = tiles[start]
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def own_pairs(table: pa.Table) -> np.ndarray:
    """Matrix of the pairs that this tile answers for: both orders, never a row with itself."""
    side = table["side"].to_numpy()
    if table["square"][0].as_py():
        return ~np.eye(len(side), dtype=bool)
    return side[:, None] != side


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the connected row with the smallest id.

    Tiles that share rows then mostly name the same root.
    """
    order = np.argsort(ids, kind="stable")
    reach = (linked | np.eye(len(linked), dtype=bool))[np.ix_(order, order)]
    label = np.arange(len(linked))
    while True:
        least = np.where(reach, label, len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    found = np.empty_like(order)
    found[order] = order[label]
    return found
