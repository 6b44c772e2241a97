"""Each kind of evidence for a document's language, on texts made up for the tests."""

from __future__ import annotations

import random

from tillroll.llm.jobs import page_languages
from tillroll.llm.language import identify_languages

WORDS = {"en": ["the", "with", "house", "thing"], "de": ["der", "nicht", "schloss", "zug"], "cy": ["llwy", "ffordd", "ddraig", "yng"]}


def _text(rng, language, n=40):
    return " ".join(rng.choices(WORDS[language], k=n))


def test_every_kind_of_evidence_counts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang, f"h{i % 7}.{'com' if lang == 'en' else 'de'}") for i, lang in enumerate(["en"] * 3_000 + ["de"] * 1_000)]
    rows += [(5_000, _text(rng, "cy"), "cy", None), (5_001, _text(rng, "cy"), "cy-GB", None)]  # a rare language
    asked = {
        6_000: (_text(rng, "cy"), None, None, "cy"),
        6_001: ("1111", None, None, "en"),  # numbers tell nothing, but most documents are English
        6_002: ("2222", "de", None, "de"),
        6_003: ("3333", None, "h1.de", "de"),  # a host with German documents
        6_004: ("4444", None, "new.de", "de"),  # an unknown host under a German suffix
        6_005: (_text(rng, "en"), "de", "h1.de", "en"),  # a wrong declaration doesn't outweigh the text
        6_006: ("6666", "x-junk", None, "en"),
    }
    rows += [(i, text, lang, host) for i, (text, lang, host, _) in asked.items()]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    got = {r.doc_id: r.identified.language for r in found.where("doc_id >= 6000").collect()}
    assert got == {i: expected for i, (*_, expected) in asked.items()}


def test_pages_declare_their_language_in_markup(spark, scratch_dir):
    rng = random.Random(2)

    def page(lang, declared):
        return f"<!DOCTYPE html><HTML class=x lang='{declared}'><style>with the house</style><p>{_text(rng, lang)}</p></html>"

    rows = [(i, f"https://www.a{i % 3}.example/x", page(lang, lang.upper())) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, None, None), (101, "no address", page("de", "")), (102, "http://b.example:80", "<p>" + _text(rng, "en"))]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: (r.language, r.accepted) for r in page_languages(spark, scratch_dir).collect()}
    assert len(got) == 63 and got[0] == ("en", True) and got[1] == ("de", True)
    assert got[101] == ("de", True) and got[102] == ("en", True) and got[100][1] is False
