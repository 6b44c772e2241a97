"""Encoding, packing, storing, archiving, classifying and formatting texts on small rows."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import domain_loss, language, packing, quality, reply_trees, token_store, warc
from tillroll.llm.encoding import TextEncoder, tokenizer_path
from tillroll.llm.jobs import formatted_conversations

ODD = [
    None, "", " ", "\n", "a.\n\n b  c,\t.d \n e. ", "it's 's don'T <|endoftext|> x", "A.B,c. \x1c x\xa0y É. é, Σς. İ.\n",
    "x.\r\ny, z", "naïve_. 3. 4, x²", "trail. ", "word " * 30_000, "日本語 テキスト。", "a\0b c",
]
DOCS = "doc_id long, text string, lang string, source string, label string"


def test_cached_encoding_equals_encoding_whole_texts():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(tokenizer_path(name))
        for text in ODD:
            whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def _docs(spark, texts=ODD):
    return spark.createDataFrame([(i, t, "en", "a", None) for i, t in enumerate(texts)], DOCS)


def test_packing_places_every_token_once_without_padding(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(_docs(spark), path, 2, capacity=512).collect()
    encoder, sequences, docs = TextEncoder(path), {}, {}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.start, bytes(r.token_ids)))
    for (_, size), pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == size and (size == 512 or size & (size - 1) == 0)
    for i, text in enumerate(ODD):
        assert b"".join(x for _, x in sorted(docs[i])) == encoder.encode(text) + np.array([2], "<u4").tobytes()


def test_token_store_round_trip(spark, scratch_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(_docs(spark), f"{scratch_dir}/ids", path, 2)
    encoder, start = TextEncoder(path), 0
    for r in token_store.token_index(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect():
        ids = encoder.encode(ODD[r.doc_id]) + np.array([2], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_archives_are_read_alike_in_ranges_of_any_size(spark, scratch_dir):
    pages = [(5, "http://a/ü b", "same"), (3, None, "same"), (9, "http://a\r\nX: y", None), (4, "u", ""), (7, "v", "é" * 5000), (8, "w", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, f"{scratch_dir}/archives", "page_id", "url", "html")
    for size in (97, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(spark, files, size).collect()}
        assert len(got) == len(pages) == warc.read_archives(spark, files, size).count()
        for page_id, _, html in pages:
            payload = (html or "").encode()
            record = got[page_id]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (record.payload_bytes, record.payload_digest) == (len(payload), digest)
            assert record.payload is None or bytes(record.payload) == payload
        assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 3, 8: 3, 9: 4}


def test_best_branch_of_a_reply_tree(spark):
    # Made-up threads: 1 answers 0; 2 and 3 answer 1; 4 answers 3.  Tree 8 holds a loop only.
    rows = [(7, 0, None, 1.0), (7, 1, 0, None), (7, 2, 1, 0.5), (7, 3, 1, 3.0), (7, 4, 3, 2.0), (8, 0, 1, 1.0), (8, 1, 0, 1.0)]
    rows = [(*r, "assistant" if r[1] % 2 else "user", f"m{r[1]}") for r in rows]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    got = reply_trees.best_branches(table, branches=2).orderBy("branch", "depth").collect()
    assert [(r.tree_id, r.branch, r.text) for r in got] == [(7, 1, x) for x in ("m0", "m1", "m3", "m4")] + [(7, 2, x) for x in ("m0", "m1", "m2")]


def test_messages_without_a_tree_id_form_one_tree(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 2, "user", "c"), (1, 0, "user", "d")]
    got = formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns) for r in got.collect()} == {(None, 3), (1, 1)}


def test_formatted_conversations_read_back(spark):
    # Made-up turns that look like the template's own marks.
    turns = [("user", "[/]\\0 [user]"), ("assistant", "</s>[INST] \\1]\n"), (None, None), ("assistant", "é")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, i, "user", str(i)) for i in range(40)]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learned = turns[1][1] + "é"
    assert (got[1].n_turns, got[1].turns_sha256) == (4, hashlib.sha256(said.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2].n_turns == 40 and got[2].loss_chars == 0


def test_quality_language_and_domain_scores(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.join(labels.where(held_out), "doc_id").select("quality", quality.quality_score(F.col("text"), model, spark).alias("p"))
    right = scored.agg(F.avg(((F.col("p") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    hidden = docs.withColumn("truth", F.col("lang")).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    found = language.identify_languages(hidden).where("lang is null and identified.has_text")
    assert found.agg(F.avg((F.col("identified.language") == F.col("truth")).cast("int"))).first()[0] > 0.97
    german, other = docs.where("lang = 'de' and doc_id % 2 = 0"), docs.where("lang <> 'de' or doc_id % 2 = 1")
    scores = domain_loss.cross_entropy_difference(other, german).join(docs, "doc_id").groupBy(F.expr("lang = 'de'")).agg(F.avg("difference"))
    means = dict(scores.where("(lang = 'de') is not null").collect())
    assert means[True] < means[False]


def test_domain_scores_know_rare_words_of_a_large_corpus(spark):
    rng = random.Random(2)
    common = [" ".join(rng.choices(["the", "of", "and", "to", "in"], k=40_000)) for _ in range(20)]
    docs = _docs(spark, [*common, "of myosin the", "of gasket the", "of gasket the", "of myosin the", None])
    target = spark.createDataFrame([(t,) for t in [*common, "of myosin and", "to myosin the", "in myosin the"]], "text string")
    scores = {}
    for share in (2e-5, 2.0):  # with and without frequent words known everywhere
        rows = domain_loss.cross_entropy_difference(docs, target, word_share=share, pair_share=share).collect()
        scores[share] = {r.doc_id: r.difference for r in rows}
        assert len(rows) == len(common) + 5 and scores[share][20] < scores[share][21] - 0.3
    assert scores[2.0].pop(24) is scores[2e-5].pop(24) is None
    assert all(abs(x - scores[2.0][i]) < 1e-9 for i, x in scores[2e-5].items())


def test_a_rare_language_is_known_in_a_large_table(spark):
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("what the other thing is there for").alias("text"), F.lit("en").alias("lang"), F.lit("a.org").alias("source"))
    rare = [(20_000 + i, "hvað er þetta og hvar er það núna", "is" if i else None, "b.is") for i in range(9)]
    docs = rows.union(spark.createDataFrame(rare, "doc_id long, text string, lang string, source string"))
    found = language.identify_languages(docs).groupBy("source", "identified.language", "identified.accepted").count().collect()
    assert {tuple(r) for r in found} == {("a.org", "en", True, 12_000), ("b.is", "is", True, 9)}


def test_odd_and_empty_tables(spark, scratch_dir):
    docs, none = _docs(spark), _docs(spark, [])
    model = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.quality_score(F.col("text"), model, spark).alias("p")).where("p between 0 and 1").count() == len(ODD)
    assert language.identify_languages(docs).where("identified.accepted").count() == len(ODD) - 4
    assert language.identify_languages(none).count() == packing.pack_documents(none, tokenizer_path("word_bpe_49k.json"), 2).count() == 0
    assert domain_loss.cross_entropy_difference(docs, none).where("difference is null").count() == 4
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages, f"{scratch_dir}/none", "page_id", "url", "html")).count() == 0


def test_a_filter_on_documents_skips_stored_tokens(spark, scratch_dir):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    token_store.write_tokens(docs.coalesce(1), f"{scratch_dir}/ids", tokenizer_path("byte_bpe_50k.json"), 2)
    found = token_store.read_tokens(spark, f"{scratch_dir}/ids").where("doc_id = 12345")
    assert found.count() == 1
    plan = found.select("doc_id", F.size("token_ids"))._jdf.queryExecution()
    plan.toRdd().count()
    read = plan.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < read <= 2 * token_store.ROW_INDEX_STRIDE  # other row groups are not decoded
