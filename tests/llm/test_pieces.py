"""SentencePiece tokens, their spans and normalisation against the library, on texts made up for the tests."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tillroll.llm.encoding import tokenizer_path
from tillroll.llm.pieces import CharacterMap, decoded_text, encode_pieces

TEXTS = [
    None, "", " ", "  a  b é 日😀\U00012345 x", "▁a▁ ▁", "\n\t a\0b", "日本 \U00012345\U00012346  ", "ﬁ ①  x ½ﷺ  ",
    "é Å\t\t b", "</s> <s>[INST]", "word " * 30_000, "x" * 5_000, " trailing  ",
]


def test_tokens_and_spans_equal_the_library(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    tokens = encode_pieces(docs, path)
    rows = tokens.select("*", decoded_text("token_ids", path).alias("decoded")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        expected = library.encode_as_offset_mapping(text) if text else {"ids": [], "offsets": []}
        assert r.token_ids == expected["ids"]
        assert r.decoded == library.decode(expected["ids"]) if text else r.decoded == ""
        if len(text) < 1_000:
            assert r.byte_ends == [len(text[:end].encode()) for _, end in expected["offsets"]]
        assert not r.byte_ends or r.byte_ends[-1] == len(text.encode())


@pytest.mark.parametrize("space_first", [True, False])
@pytest.mark.parametrize("single_spaces", [True, False])
def test_normalisation_and_origins_equal_the_library(space_first, single_spaces):
    library = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=space_first, remove_extra_whitespaces=single_spaces, escape_whitespaces=True
    )
    own = CharacterMap(library)
    for text in filter(None, TEXTS):
        plain, places = own.normalize(text)
        assert (plain, places.tolist()) == tuple(map(lambda x: x if isinstance(x, str) else list(x), library.normalize(text, with_offsets=True)))
