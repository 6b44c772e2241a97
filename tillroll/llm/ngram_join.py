"""Similarity join of texts on word n-grams, with Bayesian pruning of MinHash candidates.

1. Exact copies fold into one text, named by its smallest document.
2. Texts that agree on a band of MinHash values become candidates.  Their
   values are compared step by step, and a pair is dropped once the posterior
   probability that its Jaccard similarity reaches the threshold falls below
   the tolerance.
3. Surviving pairs span clusters.  Inside a cluster every pair is verified
   exactly on the full shingle sets.

With 20 bands of 4 values, a pair at exactly 0.8 is missed with a probability
of about 3 in 100,000 before pruning, and a more similar one less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.texts import SHINGLE_WORDS, shingle_hashes, split_words
from tillroll.llm.tiles import by_tile, own_pairs, roots, tile_rows
from tillroll.session import fresh_dir

THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS, BAND_VALUES = 20, 4
STEP = 16  # MinHash values compared between two looks at the posterior


def similar_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``links`` and ``linked_texts``.

    ``class_id`` is the smallest document that this one is connected with over
    links, its own id if there are none.  ``links`` counts the other documents
    whose text is the same or whose shingle set has a Jaccard similarity of at
    least ``threshold``; ``linked_texts`` counts the different texts among
    them.  Words are compared in lower case.  A text of fewer than ``width``
    words is one shingle.  Null texts and texts without words link to nothing.
    Ids should be unique: rows that repeat one keep the right class, but links
    count every row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    path = fresh_dir(spark, "sketches")
    docs.mapInArrow(
        lambda batches: _sketches(batches, width), "doc_id long, text_key binary, sketch binary"
    ).write.parquet(path)
    sketches = spark.read.parquet(path)

    texts = sketches.where("text_key is not null").groupBy("text_key")
    texts = texts.agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    path = fresh_dir(spark, "texts")
    texts.write.parquet(path)
    texts = spark.read.parquet(path)

    clusters = connected_components(_surviving_edges(sketches, texts, threshold, tolerance))
    path = fresh_dir(spark, "links")
    _verified(docs, texts, clusters, threshold, width).write.parquet(path)
    links = spark.read.parquet(path)
    classes = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("rep").agg(F.sum("links").alias("more"), F.sum("linked_texts").alias("linked_texts"))

    found = (
        texts.join(linked, "rep", "left")
        .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "text_key",
            F.coalesce("component", "rep").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links"),
            F.coalesce("linked_texts", F.lit(0)).cast("long").alias("linked_texts"),
        )
    )
    return (
        sketches.select("doc_id", "text_key")
        .join(found, "text_key", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
            F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"),
        )
    )


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(1)
    n = BANDS * BAND_VALUES
    return random.integers(0, 2**32, n, np.uint32) | np.uint32(1), random.integers(0, 2**32, n, np.uint32)


def _sketches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A key of each text's word sequence and its MinHash values."""
    times, mask = _multipliers()
    for batch in batches:
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        keys, values = [], []
        for start, end in zip(words.offsets, words.offsets[1:]):
            own = hashes[start:end]
            if not len(own):
                keys.append(None)
                values.append(None)
                continue
            keys.append(hashlib.md5(own.tobytes()).digest())
            shingles = shingle_hashes(own, width).astype(np.uint32)
            least = np.full(len(times), 2**32 - 1, np.uint32)
            for at in range(0, len(shingles), 1 << 14):  # bounds the matrix for very long texts
                part = (shingles[at : at + (1 << 14)] ^ mask[:, None]) * times[:, None]
                least = np.minimum(least, part.min(axis=1))
            values.append(least.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
            ["doc_id", "text_key", "sketch"],
        )


def fewest_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on): fewer make the threshold less likely than the tolerance.

    With a uniform prior, the similarity after m matches of n follows
    Beta(m + 1, n - m + 1).  Its tail above t equals the chance of at most m
    successes in n + 1 trials of probability t.
    """
    needed = []
    for n in range(STEP, BANDS * BAND_VALUES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def _surviving_edges(sketches: DataFrame, texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    own = sketches.join(texts.select(F.col("rep").alias("doc_id")), "doc_id")
    size = 4 * BAND_VALUES
    bands = [F.xxhash64(F.lit(i), F.substring("sketch", 1 + i * size, size)) for i in range(BANDS)]
    keyed = own.select("doc_id", F.explode(F.array(*bands)).alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keyed.join(shared, "band").join(own.select("doc_id", "sketch"), "doc_id")
    needed = fewest_matches(threshold, tolerance)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_tile(batches):
            values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(table.num_rows, -1)
            alive, matches, done = own_pairs(table), np.zeros((len(values),) * 2, np.int16), 0
            for n, least in needed:
                for column in values[:, done:n].T:
                    matches += column[:, None] == column
                alive &= matches >= least
                done = n
                if not alive.any():
                    break
            yield _star(table, "doc_id", alive)

    return tile_rows(members, "band", "n", "doc_id").mapInArrow(compare, "a long, b long").distinct()


def _star(table: pa.Table, key: str, linked: np.ndarray) -> pa.RecordBatch:
    """An edge from every connected row to the smallest of its component."""
    ids = table[key].to_numpy()
    root = roots(linked, ids)
    own = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[root[own]])], ["a", "b"])


def _verified(docs: DataFrame, texts: DataFrame, clusters: DataFrame, threshold: float, width: int) -> DataFrame:
    """Exact links between the texts of each cluster: per tile and text, how many and one root."""
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = (
        clusters.join(sizes, "component")
        .join(texts.select(F.col("rep").alias("node"), "copies"), "node")
        .withColumnRenamed("node", "doc_id")
    )

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            sets = [np.unique(shingle_hashes(hashes[a:b], width)).tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
            keep = [batch.column(name) for name in ("doc_id", "component", "n", "copies")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(sets, pa.binary())], ["doc_id", "component", "n", "copies", "shingles"])

    sets = docs.join(members, "doc_id").mapInArrow(
        shingled, "doc_id long, component long, n long, copies long, shingles binary"
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_tile(batches):
            rows = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in rows])
            common = shared_counts(rows)
            linked = own_pairs(table) & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-9)
            ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[roots(linked, ids)]), pa.array(linked @ copies), pa.array(linked.sum(axis=1))],
                ["rep", "root", "links", "linked_texts"],
            )

    return tile_rows(sets, "component", "n", "doc_id").mapInArrow(
        verify, "rep long, root long, links long, linked_texts long"
    )


def shared_counts(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common, from products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    column = np.unique(np.concatenate(rows), return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)))
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(rows), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common
