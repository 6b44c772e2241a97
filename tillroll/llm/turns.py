"""Messages numbered within their conversation, and digests of long ordered lists."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_within


def numbered_turns(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``turn``, ``role`` and ``text`` of every message.

    Messages follow each other by turn (null first); equal turns by role and
    text.  A null role or text becomes an empty one.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  One conversation
    may hold most of the messages: no task has to sort it alone.
    """
    given = messages.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return rank_within(given, "conv_id", order, "place")


def joined_sha256(values: DataFrame, keys: list[str], order: list[str], value: str, between: str) -> DataFrame:
    """``keys`` and ``sha256``: the hash of each key's values in ``order``, with ``between`` between them.

    The values stream through the hash, so a key may have any number of them.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *now, text in zip(*(batch.column(c).to_pylist() for c in (*keys, "_value"))):
                if now == key:
                    state.update((between + text).encode())
                    continue
                if state:
                    done.append([*key, state.hexdigest()])
                key, state = now, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, state.hexdigest())], [*keys, "sha256"])

    types = ", ".join(f"{k} {values.schema[k].dataType.simpleString()}" for k in keys)
    given = values.select(*keys, *order, F.col(value).cast("string").alias("_value"))
    return given.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(digest, f"{types}, sha256 string")
