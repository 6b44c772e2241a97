"""Benchmark leaks in documents: found in a latent semantic space, then checked word by word.

1. A randomised singular value decomposition of the benchmark's TF-IDF
   passages, computed on their partitions, gives a small space in which
   related passages point the same way.  Document frequencies come from every
   document.
2. Overlapping windows of every document, about as long as a passage, are
   projected into it.  Stretches around windows with a high cosine to a
   passage are candidates.
3. A small space cannot keep all passages of a large benchmark apart.  So
   stretches with enough of a passage's rarest words are candidates too: a text
   that holds most of a passage also holds some of any large enough part of its
   words.
4. A candidate is a leak if most of the passage's words occur there in the same
   order, and as much of its answer if one is given.

The benchmark is taken in blocks of ``BLOCK_ITEMS`` passages, which bounds what
is broadcast; each block is one scan of the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import Words, split_words

BLOCK_ITEMS = 10_000
RANK = 96
COSINE = 0.6  # between a passage and the windows around which it is looked for
STRIDE = 8  # words between the shortest windows, which are two strides long
IN_ORDER = 0.7
RARE = 0.3  # of a passage's words that a candidate must hold among the rarest

LEAKS = "doc_id long, item_id long, word long, cosine double, in_order double"


@dataclass
class Passages:
    """A block of the benchmark in the latent space."""

    vocabulary: np.ndarray  # sorted hashes of its words
    projection: np.ndarray  # a word's weighted direction; the last row, zeros, is for all other words
    items: np.ndarray  # item ids
    places: np.ndarray  # unit vectors of the items
    words: list[dict[int, int]]  # where each of an item's words occurs in it, as bits
    answers: list[dict[int, int]]  # empty where none is given
    rare: np.ndarray  # items by the rare words they hold, one word after the other
    rare_from: np.ndarray  # where each word's items begin
    sizes: np.ndarray  # words of each item
    needed: np.ndarray  # how many words of a text must be among an item's rare ones


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    in_order: float = IN_ORDER,
) -> DataFrame:
    """One row per document and benchmark passage that it holds, at its best place.

    ``word`` is where the matching stretch begins, twice as long as the passage,
    ``in_order`` the share of the passage's words found there in order, and
    ``cosine`` how alike both are.  At least ``in_order`` of the words must be
    there, and as much of the answer if ``answer_col`` gives one.  Words are
    compared in lower case.  Null or empty texts on either side match nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"), answer.alias("answer"))
    items = items.where(F.col("text").rlike(r"\S"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        leaks = _search(docs, _latent_passages(docs, block, in_order), in_order)
        found = leaks if found is None else found.union(leaks)
    return found


def _latent_passages(docs: DataFrame, block: DataFrame, in_order: float) -> Passages:
    spark = docs.sparkSession
    rows = block.toArrow().combine_chunks().sort_by("item_id")
    text = split_words(_column(rows, "text"))
    hashes, offsets = text.hashes(), text.offsets
    answers = split_words(_column(rows, "answer"))
    vocabulary = np.unique(hashes)
    words = [hashes[a:b] for a, b in zip(offsets, offsets[1:])]
    own = [answers.hashes()[a:b] for a, b in zip(answers.offsets, answers.offsets[1:])]
    weights = _inverse_frequencies(docs, vocabulary)
    base = _right_singular_vectors(block, vocabulary, weights)
    projection = np.vstack([weights[:, None] * base, np.zeros((1, base.shape[1]))]).astype(np.float32)
    numbers = np.searchsorted(vocabulary, hashes)
    places = np.add.reduceat(projection[numbers], offsets[:-1]) if len(words) else np.zeros((0, base.shape[1]), np.float32)
    return Passages(
        vocabulary, projection, rows["item_id"].to_numpy(), _unit(places), [word_places(w) for w in words],
        [word_places(a) for a in own], *_rare_words(numbers, offsets, weights, in_order),
    )


def _rare_words(numbers: np.ndarray, offsets: np.ndarray, weights: np.ndarray, in_order: float) -> tuple[np.ndarray, ...]:
    """Each passage's rarest words, so many that ``needed`` of them are left when as many are missing as may be."""
    held, needed = [np.zeros((0, 2), np.int64)], np.zeros(len(offsets) - 1, np.int64)
    for item, (a, b) in enumerate(zip(offsets, offsets[1:])):
        least = max(1, int(np.ceil(in_order * (b - a) - 1e-9)))
        needed[item] = min(least, np.ceil(RARE * (b - a)))
        words = numbers[a:b][np.argsort(-weights[numbers[a:b]], kind="stable")][: b - a - least + needed[item]]
        held.append(np.stack([np.unique(words), np.full(len(np.unique(words)), item)], axis=1))
    word, item = np.concatenate(held).T
    order = np.argsort(word, kind="stable")
    return item[order], np.searchsorted(word[order], np.arange(len(weights) + 2)), np.diff(offsets), needed


def _column(rows: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(rows[name].chunks) if rows[name].num_chunks else pa.array([], pa.string())


def _numbers(text: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's place in the vocabulary; its length for a word outside."""
    at = np.searchsorted(vocabulary, text.distinct)
    if len(vocabulary):
        at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != text.distinct] = len(vocabulary)
    return at[text.codes]


def _inverse_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of the vocabulary's words over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 1, np.int64)  # the last entry counts documents
        for batch in batches:
            text = split_words(batch.column("text"))
            numbers, size = _numbers(text, shared.value), len(total)
            for start in range(0, batch.num_rows, 256):  # one flag per document and word
                a, b = text.offsets[start], text.offsets[min(start + 256, batch.num_rows)]
                rows = np.repeat(np.arange(256)[: batch.num_rows - start], np.diff(text.offsets[start : start + 257]))
                flags = np.zeros((256, size), bool)
                flags[rows, numbers[a:b]] = True
                total[:-1] += flags[:, :-1].sum(axis=0)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counts = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(vocabulary) + 1)
    total[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return np.log((total[-1] + 1) / (total[:-1] + 1)) + 1e-3


def _right_singular_vectors(block: DataFrame, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, by random projection.

    The matrix never exists as a whole: each partition multiplies its own rows
    and the small products are added up.
    """
    context = block.sparkSession.sparkContext
    words = context.broadcast((vocabulary, weights))
    rank = min(RANK, len(vocabulary))

    def summed(basis: np.ndarray, product: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple) -> np.ndarray:
        shared = context.broadcast(basis)

        def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    text = split_words(batch.column("text").slice(start, 256))
                    rows = np.zeros((len(text.offsets) - 1, len(words.value[0])))
                    np.add.at(rows, (text.owners(), _numbers(text, words.value[0])), 1)
                    rows *= words.value[1]
                    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
                    total += product(rows, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        parts = block.select("text").coalesce(16).mapInArrow(multiply, "part binary").toLocalIterator()
        return sum((np.frombuffer(bytes(x[0])).reshape(shape) for x in parts), np.zeros(shape))

    basis = np.random.default_rng(0).normal(size=(len(vocabulary), rank))
    for _ in range(2):  # each pass turns the basis towards the leading directions
        basis = np.linalg.qr(summed(basis, lambda rows, b: rows.T @ (rows @ b), basis.shape))[0]
    inner = summed(basis, lambda rows, b: (rows @ b).T @ (rows @ b), (basis.shape[1],) * 2)
    return basis @ np.linalg.eigh(inner)[1][:, ::-1]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(docs: DataFrame, passages: Passages, in_order: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}
            ids = batch.column("doc_id").to_numpy()
            for start in range(0, batch.num_rows if len(known.items) else 0, 100):
                text = split_words(batch.column("text").slice(start, 100))
                hashes = text.hashes()
                numbers = _numbers(text, known.vocabulary)
                for doc, item, word in _candidates(text, numbers, known):
                    words = known.words[item]
                    size = int(known.sizes[item])
                    a = text.offsets[doc] + word
                    b = min(text.offsets[doc + 1], a + 4 * _step(size))
                    near = hashes[a:b].tolist()
                    if len(words.keys() - set(near)) > (1 - in_order) * size + 1e-9:
                        continue  # too many words are missing, whatever the order
                    share = common_in_order(words, near) / size
                    key = (int(ids[start + doc]), int(known.items[item]))
                    if share < in_order or share <= best.get(key, (0, 0, 0.0))[2]:
                        continue
                    answer = known.answers[item]
                    if common_in_order(answer, near) >= in_order * sum(answer.values()).bit_length():
                        place = _unit(known.projection[numbers[a:b]].sum(axis=0, keepdims=True))[0]
                        best[key] = (int(word), float(place @ known.places[item]), share)
            columns = [[*x] for x in zip(*((*k, *v) for k, v in best.items()))] or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            names = ["doc_id", "item_id", "word", "cosine", "in_order"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.mapInArrow(search, LEAKS)


def _step(size):
    """A quarter of the stretch in which a passage of ``size`` words is looked for."""
    return -(-size // 2)


def _candidates(text: Words, numbers: np.ndarray, known: Passages) -> Iterator[tuple[int, int, int]]:
    """(text, passage, first word) of every stretch that may hold a passage."""
    alike = np.unique(_stretches(*alike_windows(text, numbers, known), known))
    keys = np.union1d(alike, _with_rare_words(text, numbers, known))
    doc, item = np.divmod(keys >> 32, len(known.items))
    yield from zip(doc, item, (keys & 0xFFFFFFFF) * _step(known.sizes[item]))


def _stretches(doc: np.ndarray, item: np.ndarray, word: np.ndarray, known: Passages) -> np.ndarray:
    """Text, passage and number, as one key, of the four overlapping stretches that each word lies in; fewer at the start of a text."""
    quarter = word // _step(known.sizes[item])
    first = np.concatenate([quarter - i for i in range(4)])
    return (np.tile(doc * len(known.items) + item, 4) << 32 | first)[first >= 0]


def alike_windows(text: Words, numbers: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, passages and middle words of all windows whose cosine to a passage is at least ``COSINE``.

    A passage is compared with windows of one to two times its length, each half a window after the last.
    """
    lengths = np.diff(text.offsets)
    strides = -(-lengths // STRIDE)
    doc = np.repeat(np.arange(len(lengths)), strides)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(strides) - strides, strides)
    begin, end = text.offsets[doc] + place * STRIDE, text.offsets[doc + 1]
    # The n-th words of all strides are added at once; past the end of a text stands the empty direction.
    numbers = np.append(numbers, len(known.vocabulary))
    sums = np.zeros((len(doc), known.projection.shape[1]), np.float32)
    for i in range(STRIDE):
        sums += known.projection[numbers[np.where(begin + i < end, begin + i, len(numbers) - 1)]]
    doublings = np.ceil(np.log2(np.maximum(known.sizes / (2 * STRIDE), 1))).astype(int)
    found = [np.zeros((3, 0), np.int64)]
    for doubling in range(doublings.max() + 1 if len(doc) else 0):
        items = np.flatnonzero(doublings == doubling)
        places = known.places[items].T
        joined = np.append(doc[1:] == doc[:-1], False)
        for at in range(0, len(doc) if len(items) else 0, 1024):
            rows = np.arange(at, min(at + 1024, len(doc)))
            after = np.where(joined[rows, None], sums[np.minimum(rows + 1, len(doc) - 1)], 0)
            row, column = np.nonzero(_unit(sums[rows] + after) @ places >= COSINE)
            row += at
            middle = np.minimum((place[row] + 1) * (STRIDE << doubling), lengths[doc[row]] - 1)
            found.append(np.stack([doc[row], items[column], middle]))
        even = np.flatnonzero(place % 2 == 0)  # two strides make one of the next length
        sums, doc, place = np.add.reduceat(sums, even), doc[even], place[even] // 2
    return tuple(np.concatenate(found, axis=1))


def _with_rare_words(text: Words, numbers: np.ndarray, known: Passages) -> np.ndarray:
    """Keys of the stretches that hold enough of a passage's rare words."""
    count = known.rare_from[numbers + 1] - known.rare_from[numbers]
    at = np.repeat(np.arange(len(numbers)), count)  # once for each passage that the word is a rare one of
    within = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    item = known.rare[known.rare_from[numbers[at]] + within]
    doc = text.owners()[at]
    pairs, code, hits = np.unique(doc * len(known.items) + item, return_inverse=True, return_counts=True)
    enough = (hits >= known.needed[pairs % len(known.items)])[code]
    at, item, doc = at[enough], item[enough], doc[enough]
    keys, hits = np.unique(_stretches(doc, item, at - text.offsets[doc], known), return_counts=True)
    return keys[hits >= known.needed[(keys >> 32) % len(known.items)]]


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word a number whose bits are its places; all bits together are 2 ** length - 1."""
    where: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    return where


def common_in_order(wanted: dict[int, int], text: list[int]) -> int:
    """Length of the longest common subsequence, by a few operations on whole numbers per word of the text."""
    full = sum(wanted.values())
    open_ = full
    for word in text:
        if hit := wanted.get(word):
            hit &= open_
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return full.bit_count() - open_.bit_count()
