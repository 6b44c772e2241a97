"""Packing documents into training sequences of balanced attention cost and no padding.

Each task encodes its documents and packs them in groups of about
``GROUP_TOKENS`` tokens, so nothing is shuffled and memory stays bounded.  A
group's tokens fill full sequences exactly; what is left over fills short
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.encoding import text_encoder

CAPACITY = 4096
GROUP_TOKENS = 4_000_000
#: Cost of a piece of n tokens: n + QUADRATIC * n * n.  The default is the share of
#: attention among a layer's operations for hidden states of 2,048 values.
QUADRATIC = 1 / (6 * 2048)

PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_length int"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``start`` is the piece's place among its document's ids, ``offset`` its
    place in the sequence; ``token_ids`` holds little-endian unsigned 32-bit
    ids.  A document is its text's ids and then ``end_id``, so an empty or
    null text gives one id.  A document is cut only if no open sequence has
    room for all of it.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        base, held, tokens, used = TaskContext.get().partitionId() << 36, [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                held.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= group_tokens:
                    out, sequences = _packed(held, capacity, base + used)
                    yield from out
                    held, tokens, used = [], 0, used + sequences
        if held:
            yield from _packed(held, capacity, base + used)[0]

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECES)


def sequence_lengths(tokens: int, capacity: int) -> np.ndarray:
    """Full sequences, then powers of two that add up to the rest."""
    rest = tokens % capacity
    powers = [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]
    return np.array([capacity] * (tokens // capacity) + powers, np.int64)


def balance(
    lengths: list[int], capacity: int, cost: Callable[[int], float] = lambda n: n + QUADRATIC * n * n
) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents, longest first, in the cheapest sequence with room for them.

    Yields (document, start in the document, length, sequence, offset in it).
    Documents of a full sequence or more give up whole sequences first.  When
    no sequence has room, the emptiest one takes what it can hold.
    """
    room = sequence_lengths(sum(lengths), capacity)
    size, spent, first_open = room.copy(), np.zeros(len(room)), 0
    rest = []
    for doc, n in enumerate(lengths):
        at = 0
        while n - at >= capacity:
            yield doc, at, capacity, first_open, 0
            room[first_open] = 0
            at, first_open = at + capacity, first_open + 1
        if n > at:
            rest.append((n - at, doc, at))
    room, size, spent = room[first_open:], size[first_open:], spent[first_open:]
    for n, doc, at in sorted(rest, key=lambda x: (-x[0], x[1])):
        while n:
            fits = np.flatnonzero(room >= n)
            bin_ = fits[spent[fits].argmin()] if len(fits) else room.argmax()
            part = min(n, int(room[bin_]))
            yield doc, at, part, first_open + int(bin_), int(size[bin_] - room[bin_])
            room[bin_] -= part
            spent[bin_] += cost(part)
            n, at = n - part, at + part


def _packed(held: list[tuple[int, bytes]], capacity: int, base: int) -> tuple[Iterator[pa.RecordBatch], int]:
    lengths = [len(ids) // 4 for _, ids in held]
    sizes = sequence_lengths(sum(lengths), capacity)
    pieces = list(balance(lengths, capacity))

    def rows() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(pieces), 2000):
            doc, start, length, sequence, offset = np.array(pieces[i : i + 2000], np.int64).T
            ids = [held[d][1][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)]
            columns = [
                pa.array([held[d][0] for d in doc], pa.int64()), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                pa.array([lengths[d] for d in doc], pa.int64()), pa.array(base + sequence), pa.array(offset),
                pa.array(sizes[sequence].astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])

    return rows(), len(sizes)
