"""All pairs of texts that a few single-character edits turn into one another.

A text cut into one part more than there may be edits keeps at least one part
unchanged, at most that many places away.  So two similar texts share a part of one
at a near place of the other, and only such pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_texts(texts: DataFrame, column: str, max_edits: int) -> DataFrame:
    """``a``, ``b`` and ``edits`` for every pair of different texts within ``max_edits``; ``a`` is the shorter, then smaller one.

    Edits insert, delete or replace one code point.  ``column`` must hold no text
    twice; nulls take no part.
    """
    parts = max_edits + 1
    texts = texts.where(F.col(column).isNotNull()).select(F.col(column).alias("text"), F.length(column).alias("size"))

    def start(size: Column, part: int) -> Column:
        return F.floor(size * part / parts).cast("int")

    def piece(text: str, at: Column, size: Column) -> Column:
        return F.substring(text, at + 1, size)

    cut = [
        F.struct(F.lit(i).alias("part"), piece("text", start(F.col("size"), i), start(F.col("size"), i + 1) - start(F.col("size"), i)).alias("piece"))
        for i in range(parts)
    ]
    kept = texts.select(F.col("text").alias("a"), F.col("size").alias("length"), F.inline(F.array(*cut)))
    # A longer text looks for the parts that texts of each shorter length would have.
    sought = []
    for less in range(max_edits + 1):
        length = F.col("size") - less
        for i in range(parts):
            for shift in range(-max_edits, max_edits + 1):
                at = start(length, i) + shift
                size = start(length, i + 1) - start(length, i)
                fits = (length >= 0) & (at >= 0) & (at + size <= F.col("size"))
                sought.append(F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("part"), piece("text", at, size).alias("piece"))))
    sought = texts.select(F.col("text").alias("b"), F.inline(F.array_distinct(F.array_compact(F.array(*sought)))))
    # A stored text takes little room, its many parts do not: neither side may be sent whole to every task.
    pairs = kept.join(sought.hint("merge"), ["length", "part", "piece"]).where((F.col("length") < F.length("b")) | (F.col("a") < F.col("b")))
    edits = F.levenshtein("a", "b", max_edits)
    return pairs.select("a", "b", edits.alias("edits")).where("edits >= 0").distinct()
