"""Exact top-k inner-product search as tiled matrix products.

Vectors are packed into shards and queries into blocks.  Every tile of one
block and one shard is one matrix product, of which only each query's best k
scores are kept.  Lists of up to ``FAN_IN`` tiles are merged at a time, so no
task ever holds all of a query's lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import fresh_dir

SHARD_ROWS = 2048
FAN_IN = 32


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best other vectors.

    Vectors are arrays of integers.  Ties go to the smaller id; fewer than k
    candidates are all returned.  Null vectors take no part.  A shorter vector
    counts as followed by zeros.  Scores must fit in a long.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    rows.where("vector is not null").write.parquet(path)
    rows = spark.read.parquet(path)
    count = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards = _packed(rows, count[0], "shard", "candidates")
    queries = _packed(rows.where("is_query"), count[1], "block", "queries")

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.column("shard")[row].as_py()
                ids, matrix = _matrix(batch.column("candidates")[row].values)
                query_ids, query_matrix = _matrix(batch.column("queries")[row].values)
                best, scores = top_of_tile(query_ids, query_matrix, ids, matrix, k)
                found = best >= 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.broadcast_to(query_ids[:, None], best.shape)[found]),
                        pa.array(np.full(found.sum(), shard)), pa.array(ids[best[found]]), pa.array(scores[found]),
                    ],
                    ["query_id", "part", "vec_id", "score"],
                )

    # The cross product pairs packed blocks, not rows: it is the grid of tiles.
    tiles = shards.crossJoin(queries).repartition("shard", "block")
    lists = tiles.mapInArrow(multiply, "query_id long, part long, vec_id long, score long")
    parts = -(-count[0] // SHARD_ROWS)
    order = (F.desc("score"), F.asc("vec_id"))
    while parts > 1:
        lists, parts = lists.withColumn("part", F.floor(F.col("part") / FAN_IN)), -(-parts // FAN_IN)
        rank = F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order))
        lists = lists.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return lists.select("query_id", rank.alias("rank"), "vec_id", "score")


def _packed(rows: DataFrame, count: int, key: str, name: str) -> DataFrame:
    """Rows dealt evenly into groups of about ``SHARD_ROWS``, one row each."""
    groups = max(1, -(-count // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    return rows.groupBy(shard.alias(key)).agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))


def _matrix(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.field("vec_id").to_numpy(), members.field("vector")
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return ids, matrix


def top_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of each query's best k candidates, best first; -1 where there are fewer."""
    order = np.argsort(ids)
    width = min(queries.shape[1], candidates.shape[1])
    a, b = queries[:, :width], candidates[order, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    # Products of floating-point numbers are exact, and much faster, below 2 ** 53.
    scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T
    own = query_ids[:, None] == ids[order]
    # Among equal scores the smaller id, further left, must win: sort stably by falling score.
    lowest = np.iinfo(np.int64).min + 1  # its negative exists
    scores[own] = lowest
    k = min(k, len(ids))
    cut = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    best = np.full((len(query_ids), k), -1)
    for row, (values, least) in enumerate(zip(scores, cut)):
        near = np.flatnonzero(values >= least)
        near = near[np.argsort(-values[near], kind="stable")][:k]
        near = near[values[near] > lowest]
        best[row, : len(near)] = near
    found = np.take_along_axis(scores, np.maximum(best, 0), axis=1)
    return np.where(best >= 0, order[best], -1), found
