"""SentencePiece tokens of whole texts, each with the bytes of the original text that it stands for.

A text is normalised by the longest entry of the model's character map at every
place, and each character of the result remembers where it came from.  So a
token's length leads back to a span of the original bytes, whatever the
normalisation replaced, joined or dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

SPACE = "▁"  # how vocabularies write a space
ROWS = 100  # token lists take more room than their texts

# A model description may be continued: these fields (empty character map, no
# added space, spaces kept) replace those of its normaliser, number 3.
_AS_GIVEN = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


class PieceEncoder:
    """Encodes texts to the same ids as the model's own library, which here only merges the normalised text."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            model = file.read()
        self.library = SentencePieceProcessor(model_proto=model)
        self.merges = SentencePieceProcessor(model_proto=model + _AS_GIVEN)
        vocabulary = range(self.merges.get_piece_size())
        pieces = [self.merges.id_to_piece(i) for i in vocabulary]
        if not self.merges.is_byte(self.merges.piece_to_id("<0x00>")):
            raise ValueError("the model must write unknown characters as bytes")
        self.normalizer = CharacterMap(SentencePieceNormalizer(model_proto=model))
        self.widths = np.array([1 if self.merges.is_byte(i) else len(pieces[i]) for i in vocabulary])
        inner = {f"<0x{byte:02X}>" for byte in range(0x80, 0xC0)}
        self.continues = np.array([self.merges.is_byte(i) and pieces[i] in inner for i in vocabulary])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and the byte of ``text`` at which each token's span ends (the next one begins there).

        A token that stands for nothing in the text, such as the space before
        its first word or the first bytes of an unknown character, has an empty span.
        """
        text = text or ""
        plain, places = self.normalizer.normalize(text)
        ids = np.array(self.merges.encode(plain, num_threads=1), np.int32)
        widths = self.widths[ids]
        widths[:-1] -= self.continues[ids[1:]]  # a character ends with the last of its bytes
        ends = places[np.cumsum(widths)] if len(ids) else np.zeros(0, np.int64)
        if not text.isascii():
            data = np.frombuffer(text.encode(), np.uint8)
            ends = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[ends]
        return ids, ends

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


class CharacterMap:
    """A model's normalisation, with the origin of every character."""

    def __init__(self, normalizer: SentencePieceNormalizer):
        try:
            self.changes = dict(normalizer.decompile())
        except RuntimeError:  # the library's answer for a model whose map is empty
            self.changes = {}
        self.longest: dict[str, int] = {}
        for key in self.changes:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.starts = re.compile("[" + "".join(map(re.escape, self.longest)) + "]") if self.longest else None
        self.space_first = normalizer.normalize("a").startswith(SPACE)
        self.single_spaces = SPACE * 2 not in normalizer.normalize("a  a")

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the merges see it; for each of its characters and its end, the place in ``text``."""
        plain, places = self._replace(text) if self.starts else (text, np.arange(len(text) + 1))
        plain = plain.replace(" ", SPACE)
        if self.single_spaces:
            kept = np.array([x != SPACE for x in plain], bool)
            last = np.flatnonzero(kept)[-1] + 1 if kept.any() else 0
            kept[1:] |= kept[:-1]  # the first space after a word stays
            kept = np.flatnonzero(kept[:last])
            plain, places = "".join([plain[i] for i in kept]), places[np.append(kept, last)]
        if self.space_first and plain:
            plain, places = SPACE + plain, np.append(places[0], places)
        return plain, places

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        parts, places, done = [], [], 0
        for found in self.starts.finditer(text):
            at = found.start()
            if at < done:
                continue
            for size in range(self.longest[text[at]], 0, -1):
                new = self.changes.get(text[at : at + size])
                if new is not None and at + size <= len(text):
                    parts += [text[done:at], new]
                    places += [np.arange(done, at), np.full(len(new), at)]
                    done = at + size
                    break
        return "".join([*parts, text[done:]]), np.concatenate([*places, np.arange(done, len(text) + 1)]).astype(np.int64)


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The process's encoder of a model, shared by a worker's tasks."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` and ``byte_ends`` per row of ``docs``; a null text is an empty one, without tokens.

    Token ``i`` stands for the bytes of the UTF-8 text from ``byte_ends[i - 1]``
    (0 for the first) up to but excluding ``byte_ends[i]``.  The spans of all
    tokens join without gaps.  Other columns of ``docs`` are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [encoder.encode(text.as_py()) for text in part.column("text")]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "token_ids", "byte_ends"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, token_ids array<int>, byte_ends array<int>")


def decoded_text(token_ids: str | Column, model_file: str) -> Column:
    """The text that the model's library makes of a column of token ids."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_file)
        return pa.array([None if ids.values is None else encoder.decode(ids.values.to_numpy()) for ids in lists], pa.string())

    return decode(token_ids)
