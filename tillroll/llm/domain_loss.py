"""Cross-entropy difference: which texts look like a target domain rather than the background.

Two bigram models are counted over all target and all background texts, and a
document's score is the mean difference of its words' losses.  The models keep
every word that either side holds twice and every bigram, so they grow with
the corpus and are never held in one place: each word of a text is sent to
where its bigram is counted, and its loss is worked out there.

Words and bigrams that make up at least a fixed share of a side are counted
beforehand and known everywhere.  There are at most 1 / share of them, and they
would otherwise all meet in one place.  The scores do not depend on the shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import split_words, sums_by_text
from tillroll.session import fresh_dir

WORD_SHARE = 2e-5
PAIR_SHARE = 2e-6
LEAST = 2  # a word that neither side holds as often counts as the unknown word
ONCE_MORE = 0.1  # added to each word's count, so that no word is impossible
BACKOFF = 5.0  # how many observations the unigram estimate is worth after a word
OWN = np.array([0.0, 1.0])  # a document's word is itself part of the background, and left out there
TEXTS = 1000  # taken at a time
TOGETHER = 2_000_000  # words whose bigrams are counted in one place, about

PLACE_BITS = 40  # of a row's number: its place in its partition
PLACE_MASK = (1 << PLACE_BITS) - 1

COUNTS = ["target", "background", "target_after", "background_after"]
SENT = "place int, first long, word binary, before binary, owner binary, last binary, doc_id array<long>, words array<long>, target array<double>, background array<double>"
SUMS = "first long, owner binary, target binary, background binary, doc_id array<long>, words array<long>"
SCORES = "doc_id long, words long, target double, background double"


@dataclass
class Frequent:
    """Both sides' totals, and their counts (columns: target, background) of what is frequent."""

    words: np.ndarray  # sorted hashes
    single: np.ndarray  # how often each word occurs; the last row is the unknown word
    after: np.ndarray  # how often another word follows it
    pairs: np.ndarray  # sorted: the number of the first word, or of a text's start, and that of the second
    together: np.ndarray
    total: np.ndarray
    texts: np.ndarray
    size: int  # of the whole vocabulary

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones; -1 for another."""
        return _find(self.words, hashes)

    def following(self, after: np.ndarray) -> np.ndarray:
        """What a word adds to the loss of the next one."""
        return np.log(np.maximum(after - OWN, 0) + BACKOFF)

    def losses(self, together: np.ndarray, single: np.ndarray) -> np.ndarray:
        """Losses without what the word before adds."""
        share = (np.maximum(single - OWN, 0) + ONCE_MORE) / (np.maximum(self.total - OWN, 0) + ONCE_MORE * self.size)
        return -np.log(np.maximum(together - OWN, 0) + BACKOFF * share)


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    word_share: float = WORD_SHARE,
    pair_share: float = PAIR_SHARE,
) -> DataFrame:
    """``doc_id``, ``words``, ``target_loss``, ``background_loss`` and ``difference`` per document.

    ``docs`` must come from storage, as its rows are told apart by their place there.
    Losses are in nats per word, over the whole text.  A low difference means
    close to the target.  A text without words, null ones included, has null
    losses.  With an empty target or background, that side's model is uniform.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.lit(False).alias("target"))
    sides = docs.union(target.select(F.lit(None).cast("long"), F.col(target_text_col), F.lit(True)))
    frequent = _frequent(sides.select("text", "target"), word_share, pair_share)
    context = docs.sparkSession.sparkContext
    places = max(context.defaultParallelism, int(frequent.total.sum()) // TOGETHER)
    shared = context.broadcast(frequent)
    sent = sides.mapInArrow(lambda batches: _send(batches, shared.value, places), SENT)
    sums = sent.repartitionById(places, F.col("place")).mapInArrow(lambda batches: _settle(batches, shared.value), SUMS)
    found = sums.repartition("first").sortWithinPartitions("first").mapInArrow(_add_up, SCORES)
    mean = {side: F.when(F.col("words") > 0, F.col(side) / F.col("words")) for side in ("target", "background")}
    return found.select(
        "doc_id", "words", mean["target"].alias("target_loss"), mean["background"].alias("background_loss"),
        (mean["target"] - mean["background"]).alias("difference"),
    )


def _frequent(sides: DataFrame, word_share: float, pair_share: float) -> Frequent:
    spark, path = sides.sparkSession, fresh_dir(sides.sparkSession, "word-counts")
    counted = sides.mapInArrow(_count_words, "key long, " + ", ".join(f"{c} long" for c in COUNTS))
    counted.groupBy("key").agg(*[F.sum(c).alias(c) for c in COUNTS]).write.parquet(path)
    counts = spark.read.parquet(path)
    unknown = (F.col("target") < LEAST) & (F.col("background") < LEAST)
    sums = counts.groupBy(unknown.alias("unknown")).agg(F.count(F.lit(1)), *[F.sum(c) for c in COUNTS]).collect()
    total = sum((np.array(r[2:], float) for r in sums), np.zeros(4))
    others = sum((np.array(r[2:], float) for r in sums if r[0]), np.zeros(4))
    size = sum(r[1] for r in sums if not r[0]) + 1
    bounds = np.maximum(LEAST, total[:2] * word_share).tolist()
    words = _listed(counts, bounds)
    hashes = words["key"].to_numpy().view(np.uint64)
    table = np.vstack([np.stack([words[c].to_numpy() for c in COUNTS], axis=1), others])
    shared = spark.sparkContext.broadcast(hashes)
    pairs = sides.mapInArrow(lambda batches: _count_pairs(batches, shared.value), "key long, target long, background long")
    pairs = pairs.groupBy("key").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    pairs = _listed(pairs, np.maximum(LEAST, total[:2] * pair_share).tolist())
    together = np.stack([pairs[c].to_numpy() for c in COUNTS[:2]], axis=1).astype(float)
    return Frequent(
        hashes, table[:, :2], table[:, 2:], pairs["key"].to_numpy(), together, total[:2], total[:2] - total[2:], size
    )


def _listed(counts: DataFrame, bounds: list[float]) -> pa.Table:
    """Counts that reach either side's bound, by key as an unsigned number."""
    kept = counts.where((F.col("target") >= bounds[0]) | (F.col("background") >= bounds[1])).toArrow()
    return kept.take(np.argsort(kept["key"].to_numpy().view(np.uint64)))


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 2 * TEXTS) -> Iterator[pa.RecordBatch]:
    """A few texts at a time: arrays per word stay small."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _last(offsets: np.ndarray) -> np.ndarray:
    """Which words end a text."""
    last = np.zeros(offsets[-1], bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return last


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        text = split_words(batch.column("text"))
        target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), np.diff(text.offsets))
        followed, size = ~_last(text.offsets), len(text.distinct)
        chosen = (target, ~target, target & followed, ~target & followed)
        counts = [pa.array(np.bincount(text.codes[x], minlength=size)) for x in chosen]
        yield pa.RecordBatch.from_arrays([pa.array(text.distinct.view(np.int64)), *counts], ["key", *COUNTS])


def _pairs(numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key for each word and the one before it, 0 standing for a text's start; -1 if either is not frequent."""
    before = np.concatenate([[0], numbers[:-1] + 1])[: len(numbers)]
    known = (numbers >= 0) & (before > 0)
    first = offsets[:-1][np.diff(offsets) > 0]
    before[first], known[first] = 0, numbers[first] >= 0
    return np.where(known, before << 32 | numbers, -1)


def _count_pairs(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        text = split_words(batch.column("text"))
        pairs = _pairs(_find(vocabulary, text.distinct)[text.codes], text.offsets)
        target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), np.diff(text.offsets))[pairs >= 0]
        distinct, codes = np.unique(pairs[pairs >= 0], return_inverse=True)
        counts = [pa.array(np.bincount(codes[x], minlength=len(distinct))) for x in (target, ~target)]
        yield pa.RecordBatch.from_arrays([pa.array(distinct), *counts], ["key", "target", "background"])


def _send(batches: Iterable[pa.RecordBatch], frequent: Frequent, places: int) -> Iterator[pa.RecordBatch]:
    """Add up the losses of frequent bigrams, and pack the other words by the place that counts their bigrams.

    All bigrams that end in the same word go to one place, which thereby also
    counts the word; those of a frequent word are spread.
    """
    schema = pa.schema([
        ("place", pa.int32()), ("first", pa.int64()), *[(c, pa.binary()) for c in ("word", "before", "owner", "last")],
        ("doc_id", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())),
        ("target", pa.list_(pa.float64())), ("background", pa.list_(pa.float64())),
    ])
    row = TaskContext.get().partitionId() << PLACE_BITS
    following = frequent.following(frequent.after)
    listed = frequent.losses(frequent.together, frequent.single[frequent.pairs & 0xFFFFFFFF])
    for part in _slices(batches, TEXTS):
        text = split_words(part.column("text"))
        target = part.column("target").to_numpy(zero_copy_only=False)
        hashes, last, owner = text.hashes(), _last(text.offsets), text.owners()
        numbers = _find(frequent.words, text.distinct)[text.codes]
        pair = _find(frequent.pairs, _pairs(numbers, text.offsets))
        losses = np.where((pair >= 0)[:, None], listed[pair], 0) if len(listed) else np.zeros((len(pair), 2))
        losses += np.where(((numbers >= 0) & ~last)[:, None], following[numbers], 0)
        sums = sums_by_text(losses, text.offsets)
        size = np.diff(text.offsets)
        sums[size > 0] += frequent.following(frequent.texts)
        rows = []
        if not target.all():
            own = np.flatnonzero(~target)
            scored = [part.column("doc_id").take(pa.array(own)).to_pylist(), size[own], sums[own, 0], sums[own, 1]]
            rows.append([row // TEXTS % places, row, None, None, own.astype(np.int32).tobytes(), None, *scored])
        before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
        before[text.offsets[:-1][size > 0]] = 0
        rest = np.flatnonzero(pair < 0)
        spread = hashes[rest] ^ np.where(numbers[rest] >= 0, before[rest] * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
        place = ((spread * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(places)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        rest, place = rest[order], place[order]
        owner = np.where(target[owner], -1, owner).astype(np.int32)
        for some in np.split(np.arange(len(rest)), np.flatnonzero(np.diff(place)) + 1):
            if len(some):
                words = rest[some]
                steps = np.diff(owner[words], prepend=np.int32(0))  # small numbers take less room
                packed = [x.tobytes() for x in (hashes[words], before[words], steps, last[words])]
                rows.append([place[some[0]], row, *packed, None, None, None, None])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        row += TEXTS


def _settle(batches: Iterable[pa.RecordBatch], frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """Count the bigrams that were sent here, and add up their losses by document.

    The sums go back as they came, packed by the texts that were taken together.
    """
    schema = pa.schema([
        ("first", pa.int64()), *[(c, pa.binary()) for c in ("owner", "target", "background")],
        ("doc_id", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())),
    ])
    packed: list[list[np.ndarray]] = [[], [], [], []]
    for batch in batches:
        for first, word, before, owner, last, doc_id, words, *sums in zip(*(c.to_pylist() for c in batch.columns[1:])):
            if word is None:
                row = [first, owner, *(np.array(x).tobytes() for x in sums), doc_id, words]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)
                continue
            owner = np.cumsum(np.frombuffer(owner, np.int32), dtype=np.int64)
            arrays = (np.frombuffer(word, np.uint64), np.frombuffer(before, np.uint64), np.where(owner < 0, -1, first + owner), np.frombuffer(last, bool))
            for whole, x in zip(packed, arrays):
                whole.append(x)
    if not packed[0]:
        return
    word, before, row, last = (np.concatenate(x) for x in packed)
    packed.clear()
    scored = row >= 0
    distinct, code = np.unique(word, return_inverse=True)
    single = _by_side(code, scored, len(distinct))
    after = _by_side(code[~last], scored[~last], len(distinct))
    rare = single.max(axis=1) < LEAST
    single[rare], after[rare] = frequent.single[-1], frequent.after[-1]
    number = frequent.numbers(distinct)
    known = number >= 0
    single[known] = frequent.single[number[known]]
    following = frequent.following(after)
    following[known] = 0  # already added
    pairs, pair = np.unique((before ^ word >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) ^ word, return_inverse=True)
    together = _by_side(pair, scored, len(pairs))
    row, code, pair, last = row[scored], code[scored], pair[scored], last[scored]
    if not len(row):
        return
    losses = frequent.losses(together[pair], single[code]) + np.where(last[:, None], 0, following[code])
    begin = np.flatnonzero(np.diff(row, prepend=-1))  # the words of a document stand together
    sums, row = np.add.reduceat(losses, begin, axis=0), row[begin]
    owner = (row & PLACE_MASK) % TEXTS
    first = row - owner
    for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(first)) + 1):
        found = [first[some[0]], *(x[some].tobytes() for x in (owner.astype(np.int32), sums[:, 0], sums[:, 1])), None, None]
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(found, schema)], schema=schema)


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Losses of whole documents, from the sums that came back for the texts taken together."""
    now, sums, docs = None, np.zeros((TEXTS, 2)), None

    def scores() -> Iterator[pa.RecordBatch]:
        if docs is not None:
            owner, doc_id, words = docs
            losses = [pa.array(x) for x in sums[owner].T]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(words, pa.int64()), *losses], ["doc_id", "words", "target", "background"])

    for batch in batches:
        for first, owner, target, background, doc_id, words in zip(*(c.to_pylist() for c in batch.columns)):
            if first != now:
                yield from scores()
                now, docs = first, None
                sums[:] = 0
            owner = np.frombuffer(owner, np.int32)
            np.add.at(sums, owner, np.stack([np.frombuffer(target), np.frombuffer(background)], axis=1))
            docs = (owner, doc_id, words) if doc_id is not None else docs
    yield from scores()


def _by_side(codes: np.ndarray, background: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(codes[x], minlength=size) for x in (~background, background)], axis=1).astype(float)
