"""Quality classifier on averaged subword embeddings, trained by stochastic gradient descent.

A document is the mean of the learned vectors of its hashed character
trigrams, words and word pairs; a softmax over two outputs gives the score.
The model is fitted on a bounded sample of labelled documents and then
applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import in_slices, split_words, sums_by_text, text_bytes

BUCKETS = 1 << 17
DIMENSIONS = 8
ROWS_PER_CLASS = 2000
EPOCHS = 6
STEP = 20.0  # large, as a mean spreads each step over thousands of features


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of several texts, as (buckets, offsets) for trigrams of bytes, words and word pairs.

    A pair of equal words is always the same feature, whatever the word.
    """
    data, offsets = text_bytes(texts)
    wide = data.astype(np.uint32)
    grams = np.zeros(len(wide), np.uint32)
    if len(wide) > 2:
        grams[:-2] = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16)
    words = split_words(texts)
    single = (words.distinct % np.uint64(BUCKETS // 4)).astype(np.int64)[words.codes] + BUCKETS // 2
    pairs = np.zeros(len(words.codes), np.int64)
    if len(pairs):
        mixed = words.distinct * np.uint64(0x9E3779B97F4A7C15)
        both = mixed[words.codes[:-1]] ^ words.distinct[words.codes[1:]]
        pairs[1:] = (both >> np.uint64(20)) % np.uint64(BUCKETS // 4 - 2)
        pairs[1:][words.codes[:-1] == words.codes[1:]] = BUCKETS // 4 - 2
        pairs[words.offsets[:-1][np.diff(words.offsets) > 0]] = BUCKETS // 4 - 1  # a text's first word
    return [(grams.astype(np.int64), offsets), (single, words.offsets), (pairs + BUCKETS // 4 * 3, words.offsets)]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_class: int = ROWS_PER_CLASS,
) -> np.ndarray:
    """Fit on at most ``rows_per_class`` documents of each label, 0 and 1; other labels are ignored.

    Returns what each feature adds to the log-odds of label 1 (the softmax is
    linear in the mean vector), and as last entry the constant.  Without
    labelled documents of both kinds the constant gives the known share alone.
    """
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    counts = dict(labels.where("label in (0, 1)").groupBy("label").count().collect())
    prior = np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    sample = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
        sample = part if sample is None else sample.union(part)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_id")
    rows = texts.mapInArrow(_counted, "id long, label int, buckets binary, weights binary").toArrow().sort_by("id")
    known = rows["label"].to_numpy()
    examples = [
        (np.frombuffer(b, np.int32), np.frombuffer(w, np.float32), y)
        for b, w, y in zip(rows["buckets"].to_pylist(), rows["weights"].to_pylist(), known)
    ]
    if len(set(known.tolist())) < 2:
        return np.append(np.zeros(BUCKETS), prior)
    vectors, outputs, bias = _descend(examples)
    balance = np.log((known == 1).sum() / (known == 0).sum())
    slope = outputs[:, 1] - outputs[:, 0]
    return np.append(vectors @ slope, bias[1] - bias[0] + prior - balance)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features and their shares of all its features."""
    for batch in batches:
        kinds = text_features(batch.column("text"))
        buckets, weights = [], []
        for row in range(batch.num_rows):
            own = np.concatenate([values[offsets[row] : offsets[row + 1]] for values, offsets in kinds])
            distinct, counts = np.unique(own, return_counts=True)
            buckets.append(distinct.astype(np.int32).tobytes())
            weights.append((counts / max(1, len(own))).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id").cast(pa.int64()), batch.column("label"), pa.array(buckets, pa.binary()), pa.array(weights, pa.binary())],
            ["id", "label", "buckets", "weights"],
        )


def _descend(examples: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    outputs = random.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    total, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            buckets, weights, label = examples[i]
            mean = weights @ vectors[buckets]
            odds = np.exp((z := mean @ outputs + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            rate = 1 - done / total
            vectors[buckets] -= (STEP * rate) * np.outer(weights, outputs @ error)
            outputs -= (0.2 * rate) * np.outer(mean, error)
            bias -= (0.02 * rate) * error
            done += 1
    return vectors, outputs, bias


def quality_score(text: Column, model: np.ndarray, spark) -> Column:
    """Probability of label 1 for a text column; a null text counts as empty and gets the constant's."""
    shared = spark.sparkContext.broadcast(model.astype(np.float32))

    def probabilities(texts: pa.Array) -> np.ndarray:
        total, count = 0.0, 0
        for values, offsets in text_features(texts):
            total = total + sums_by_text(shared.value[values], offsets)
            count = count + np.diff(offsets)
        odds = total / np.maximum(count, 1) + shared.value[-1]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(in_slices(texts, probabilities))

    return score(text)
