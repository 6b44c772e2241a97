"""Similarity join, leak search, vector search and components against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.decontaminate import _latent_passages, _numbers, alike_windows, benchmark_leaks, common_in_order, word_places
from tillroll.llm.ngram_join import fewest_matches, similar_texts
from tillroll.llm.texts import split_words
from tillroll.llm.vector_search import top_inner_products

DOCS = "doc_id long, text string, label string, n int"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefg", k=4)) for _ in range(n)]


def _shingles(text: str) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _expected_links(texts: dict[int, str | None]) -> dict[int, set[int]]:
    sets = {i: _shingles(t or "") for i, t in texts.items()}
    return {
        i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets
    }


def test_similarity_join_equals_all_pairs(spark):
    rng = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "  ", 3: "one two", 4: "ONE  two", 5: "one two three"}
    for base in range(12):
        words = _words(rng, 300)
        for copy in range(1 + 3 * (base % 4)):
            edited = list(words)
            for _ in range(copy * 2):
                edited[rng.randrange(len(edited))] = "new"
            texts[len(texts)] = " ".join(edited)
    crowd = _words(rng, 400)  # more near copies than fit in one tile
    for i in range(300):
        edited = list(crowd)
        edited[i] = "other"
        texts[len(texts)] = " ".join(edited)
    texts[len(texts)] = " ".join(_words(rng, 60_000))
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    got = {r.doc_id: r for r in similar_texts(spark.createDataFrame(rows, DOCS)).collect()}
    expected = _expected_links(texts)
    assert {i: r.links for i, r in got.items()} == {i: len(x) for i, x in expected.items()}
    for i, linked in expected.items():
        assert got[i].class_id <= min({i, *linked})
        assert all(got[j].class_id == got[i].class_id for j in linked)
    assert got[0].class_id == 0 and got[1].class_id == 1 and got[3].class_id == got[4].class_id == 3


def test_fewer_matches_are_needed_at_first():
    needed = dict(fewest_matches(0.8, 1e-4))
    assert needed[16] < 16 * 0.8 and needed[80] / 80 > needed[16] / 16


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (5, 4), (5, 4)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}


def test_leaks_are_found_reworded_and_nothing_else(spark):
    rng = random.Random(5)
    items = [" ".join(_words(rng, n)) for n in (15, 30, 56, 20)]
    reworded = items[1].split()
    reworded[4] = reworded[17] = "instead"
    cut_off = items[2].split()[:-8]
    texts = [
        " ".join(_words(rng, 77)) + " " + items[0].upper() + " " + " ".join(_words(rng, 50)),
        " ".join(_words(rng, 500) + reworded),
        " ".join(_words(rng, 20) + cut_off + _words(rng, 20)),
        " ".join(_words(rng, 3000)), None, "", items[3],
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (6, 3)}


def test_an_answer_must_be_there_only_if_one_is_given(spark):
    rng = random.Random(6)
    passage = _words(rng, 40)
    docs = spark.createDataFrame([(1, " ".join(passage[:34]), "x", 1)], DOCS)
    bench = [(1, " ".join(passage), None), (2, " ".join(passage), " ".join(passage[-5:])), (3, " ".join(passage), " ".join(passage[3:6]))]
    bench = spark.createDataFrame(bench, "item_id long, text string, answer string")
    assert {r.item_id for r in benchmark_leaks(docs, bench, answer_col="answer").collect()} == {1, 3}


def test_every_verbatim_passage_of_a_large_benchmark_is_found(spark):
    rng = random.Random(7)
    common = ["".join(rng.choices("abcdefg", k=4)) for _ in range(1500)]
    items = [" ".join(rng.choices(common, k=rng.choice([8, 12, 25, 60, 150]))) for _ in range(3000)]
    texts = [" ".join([*rng.choices(common, k=rng.randrange(90)), items[i], *rng.choices(common, k=70)]) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(8)
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()} == {(i, i) for i in range(400)}


def test_the_latent_space_alone_finds_most_passages_of_a_large_benchmark(spark):
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefg", k=4)) for _ in range(1500)]
    items = [" ".join(rng.choices(common, k=rng.choice([12, 25, 60, 150]))) for _ in range(2000)]
    texts = [" ".join([*rng.choices(common, k=rng.randrange(90)), items[i], *rng.choices(common, k=70)]) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(i, x, None) for i, x in enumerate(items)], "item_id long, text string, answer string")
    known = _latent_passages(docs, bench, 0.7)
    text = split_words(pa.array(texts))
    doc, item, _ = alike_windows(text, _numbers(text, known.vocabulary), known)
    found = {*zip(doc.tolist(), item.tolist())}
    assert sum((i, i) in found for i in range(300)) >= 0.9 * 300
    assert len(found) < 0.02 * 300 * 2000  # few others have to be checked


def test_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 20)), rng.integers(0, 6, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_in_order(word_places(a), b.tolist()) == table[-1, -1]


@pytest.mark.parametrize("largest", [3, 2**29])
def test_vector_search_equals_sorting_all(spark, largest):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-largest, largest, 4 + i % 2).tolist()) for i in range(5000)]
    rows += [(5000, None), (5001, []), (5002, rows[0][1])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") % 1000 == 0, k=7)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 5000, 1000):
        score = {i: sum(x * y for x, y in zip(v, rows[q][1])) for i, v in rows if v is not None and i != q}
        assert found[q] == sorted(score.items(), key=lambda x: (-x[1], x[0]))[:7]
    assert set(found) == set(range(0, 5000, 1000))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c", "x", 1)], DOCS)
    assert similar_texts(docs).count() == 0
    assert benchmark_leaks(docs, some.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert benchmark_leaks(some, bench).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert top_inner_products(vectors, F.lit(True)).count() == 0
