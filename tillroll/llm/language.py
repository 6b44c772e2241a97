"""Language identification that weighs a text against what its page and host declare.

Three kinds of evidence are multiplied as probabilities:

* the text, under byte-trigram models counted over all documents by the
  language they declare;
* the declared language, by how often documents in each language declare it;
* the host, by the languages of its other documents, smoothed towards those of
  its address suffix, and these towards those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import in_slices, sums_by_text, text_bytes
from tillroll.session import fresh_dir

BUCKETS = 1 << 14
LEAST = 2  # documents that must declare a language, at any size of the table
FOREIGN = 0.02  # share of a text's trigrams that follow the corpus at large instead of its language
EVIDENCE = 50  # trigrams that count as independent, at most
SMOOTHING = 20.0  # documents that the next wider level is worth


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in one row, and where each text begins; 0 where none begins within a text."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    wide = data.astype(np.uint32)
    grams = np.zeros(len(wide), np.int64)
    if len(wide) > 2:
        grams[:-2] = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(18)
    for back in (1, 2):
        last = offsets[1:] - back
        grams[last[last >= offsets[:-1]]] = 0
    return grams, offsets


def address_suffix(host: Column) -> Column:
    """Last label of a host name, such as a country's; null for a name without a dot."""
    return F.when(F.contains(host, F.lit(".")), F.lower(F.substring_index(host, ".", -1)))


def identify_languages(
    docs: DataFrame,
    text_col: str = "text",
    declared_col: str = "lang",
    host_col: str = "source",
    out: str = "identified",
) -> DataFrame:
    """Add a column ``out`` with ``language``, ``probability``, ``has_text`` and ``accepted`` to ``docs``.

    Null and unknown declared languages, hosts and suffixes give no evidence.
    A null text or one without letters has ``has_text`` false, and its
    language rests on the other evidence.  If no document declares a language,
    language and probability are null.  A document is accepted if it has text
    and no language is known or one is likelier than all others together.
    """
    spark = docs.sparkSession
    text, host = F.col(text_col), F.col(host_col).cast("string")
    declared = F.lower(F.substring_index(F.trim(F.col(declared_col)), "-", 1))
    has_text = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    languages, counts = _count_trigrams(docs.select(text.alias("text"), declared.alias("declared")))
    if not languages:
        nothing = F.struct(F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
        return docs.withColumn(out, _decision(nothing, has_text))
    n = len(languages)
    # What no language is known for is equally likely in all of them, however much is known of each.
    usual = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * BUCKETS)
    own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    model = np.log((1 - FOREIGN) * own + FOREIGN * usual).astype(np.float32)
    model[:, 0] = 0  # no trigram
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("int")
    def likeliest(texts: pa.Array) -> pa.Array:
        return pa.array(_likelihoods(texts, shared.value).argmax(axis=1), pa.int32())

    # What texts alone say, per host and declared language: summed before anything is joined.
    votes = docs.select(host.alias("host"), declared.alias("declared"), F.when(has_text, likeliest(text)).alias("number"))
    path = fresh_dir(spark, "language-votes")
    votes.groupBy("host", "declared", "number").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    every_host = spark.read.parquet(path).select("host").distinct()
    votes = spark.read.parquet(path).where("number is not null")
    overall = np.zeros(n)
    declares = np.zeros((n + 1, n))  # the last row stands for no or an unknown declaration
    for said, number, count in votes.groupBy("declared", "number").agg(F.sum("n")).where(F.col("declared").isin(languages)).toLocalIterator():
        declares[languages.index(said), number] += count
    for number, count in votes.groupBy("number").agg(F.sum("n")).collect():
        overall[number] += count
    declares[:n] = np.log((declares[:n] + 0.5) / (declares[:n].sum(axis=0) + 0.5 * n))
    overall = (overall + 1) / (overall.sum() + n)
    path = fresh_dir(spark, "host-languages")
    _host_votes(every_host, votes).write.parquet(path)
    hosts = spark.read.parquet(path)

    @F.arrow_udf("struct<language:string,probability:double>")
    def decide(texts: pa.Array, said: pa.Array, of_host: pa.Array, of_suffix: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.index_in(said, pa.array(languages)), n).to_numpy(zero_copy_only=False)
        best, share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for at in range(0, len(texts), 250):
            part = slice(at, at + 250)
            weight = _likelihoods(texts[part], shared.value) + declares[known[part]]
            weight += np.log(_smoothed(of_host[part], _smoothed(of_suffix[part], overall)))
            weight = np.exp(weight - weight.max(axis=1, keepdims=True))
            best[part] = weight.argmax(axis=1)
            share[part] = weight.max(axis=1) / weight.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(languages).take(pa.array(best)), pa.array(share)], ["language", "probability"])

    # The document travels as one value, so its columns may have any names.
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    rows = docs.select(whole.alias("_doc"), text.alias("_text"), declared.alias("_declared"), host.alias("_host"), has_text.alias("_has"))
    found = decide(F.col("_text"), F.col("_declared"), F.col("_host_votes"), F.col("_suffix_votes"))
    joined = rows.join(hosts, "_host", "left").withColumn("_found", found)
    return joined.select("_doc.*", _decision(F.col("_found"), F.col("_has")).alias(out))


def _decision(found: Column, has_text: Column) -> Column:
    accepted = has_text & (F.coalesce(found["probability"], F.lit(1.0)) > 0.5)
    return F.struct(
        found["language"].alias("language"), found["probability"].alias("probability"),
        has_text.alias("has_text"), accepted.alias("accepted"),
    )


def _likelihoods(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language; trigrams beyond ``EVIDENCE`` only sharpen the mean."""

    def totals(part: pa.Array) -> np.ndarray:
        grams, offsets = _trigrams(part)
        size = np.diff(offsets)
        total = np.stack([sums_by_text(row[grams], offsets) for row in model], axis=1)
        return total * (np.minimum(size, EVIDENCE) / np.maximum(size, 1))[:, None]

    return in_slices(texts, totals)


def _count_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Declared languages with enough documents, and their trigram counts over all of these documents.

    Only codes of two or three letters are languages, so there are never more than such codes.
    """
    numbers = docs.where(F.col("declared").rlike("^[a-z]{2,3}$")).groupBy("declared").agg(F.count(F.lit(1)).alias("n"))
    languages = sorted(x[0] for x in numbers.where(F.col("n") >= LEAST).select("declared").collect())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pc.index_in(batch.column("declared"), pa.array(languages)).to_numpy(zero_copy_only=False)
            order = np.argsort(numbers, kind="stable")  # one language after the other, so that one row of counts is enough
            begin = np.flatnonzero(np.diff(numbers[order], prepend=-1))
            for rows in np.split(order, begin[1:]) if len(order) else []:
                total = np.zeros(BUCKETS, np.int64)
                for at in range(0, len(rows), 250):
                    total += np.bincount(_trigrams(batch.column("text").take(pa.array(rows[at : at + 250])))[0], minlength=BUCKETS)
                bucket = np.flatnonzero(total)
                language = np.full(len(bucket), numbers[rows[0]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(language, pa.int32()), pa.array(bucket, pa.int32()), pa.array(total[bucket])],
                    ["language", "bucket", "n"],
                )

    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        rows = docs.where(F.col("declared").isin(languages)).mapInArrow(count, "language int, bucket int, n long")
        rows = rows.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
        counts[rows["language"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return languages, counts


def _host_votes(hosts: DataFrame, votes: DataFrame) -> DataFrame:
    """How many documents of each host, and of its address suffix, are in which language; only languages that occur."""
    votes = votes.where("host is not null").withColumn("suffix", address_suffix(F.col("host")))

    def listed(key: str) -> DataFrame:
        counts = votes.where(F.col(key).isNotNull()).groupBy(key, "number").agg(F.sum("n").alias("n"))
        return counts.groupBy(key).agg(F.collect_list(F.struct("number", "n")).alias(f"_{key}_votes"))

    hosts = hosts.where("host is not null").join(listed("host"), "host", "left").withColumn("suffix", address_suffix(F.col("host")))
    return hosts.join(listed("suffix"), "suffix", "left").select(F.col("host").alias("_host"), "_host_votes", "_suffix_votes")


def _smoothed(votes: pa.Array, wider: np.ndarray) -> np.ndarray:
    """Shares of the languages by row, smoothed towards ``wider``."""
    counts = np.zeros((len(votes), wider.shape[-1]))
    rows = np.repeat(np.arange(len(votes)), pc.fill_null(pc.list_value_length(votes), 0).to_numpy(zero_copy_only=False))
    flat = votes.flatten()
    counts[rows, flat.field("number").to_numpy()] = flat.field("n").to_numpy()
    return (counts + SMOOTHING * wider) / (counts.sum(axis=1, keepdims=True) + SMOOTHING)
