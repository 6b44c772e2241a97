"""The corpus pipeline's stages on odd, repeated and missing rows with columns of any name."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label string, n int, class_id long, _id long"


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a.example", None, "x", 1, 7, 7) for i, t in texts], COLUMNS)


def _write_side_tables(spark, folder, labels, items):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_filter_odd_rows_and_keep_columns(spark, scratch_dir):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))

    passage, base = words(30), words(200)
    texts = [
        (1, base), (1, base), (2, base.upper()), (3, base.replace(" ", "  ", 3)), (4, base + " " + words(3)),
        (5, words(50) + " " + passage + " " + words(50)), (6, words(40)), (7, None), (8, ""), (9, words(30_000)), (10, "hello"),
    ]
    docs = _table(spark, texts)
    # Made-up labels: junk against prose.
    _write_side_tables(spark, scratch_dir, [(i, 1, 0) for i in range(1, 7)] + [(8, None, None)], [(1, passage), (2, None)])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert out.columns == docs.columns, name
        kept[name] = sorted(r.doc_id for r in out.select("doc_id").collect())
    everything = sorted(i for i, _ in texts)
    assert kept["quality classifier"] == everything  # only good labels are known
    assert kept["language identification"] == [i for i in everything if i not in (7, 8)]
    assert kept["n-gram similarity join"] == [1, 5, 6, 7, 8, 9, 10]
    assert kept["benchmark decontamination"] == [i for i in everything if i != 5]


def test_stages_in_turn_on_few_and_no_rows(spark, scratch_dir):
    _write_side_tables(spark, scratch_dir, [(1, 1, 0)], [])
    for texts, expected in (([], set()), ([(1, "one two three"), (2, "one two three"), (3, None)], {1})):
        docs = _table(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, scratch_dir)
        assert {r.doc_id for r in docs.collect()} == expected
