"""Token ids of whole texts by a public tokenizer, with each distinct word encoded once.

The tokenizers used here never merge across the boundary between a word and
the white space before the next word, so a text's ids are its words' ids in a
row.  Tests compare this with encoding whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

REMEMBERED = 700_000

# Byte-level vocabularies write a byte as its Latin-1 character if that is
# visible, and the others, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
SPACE = chr(BYTE_CHARACTERS[ord(" ")])

# Places where both sides are certain to be separate pieces for a byte-level
# tokenizer: around one space or line break between two words.
_CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")

# For a tokenizer that drops white space also a lone mark after a letter.
_MARKS = re.compile(rb"(?<=[a-z])(?=[.,](?:\s|$))")


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens' strings are ordinary text.

    The dictionary itself holds the ids of words seen lately.  When it is full,
    it starts anew and only words that occur again are taken over, so memory
    stays bounded and frequent words stay known.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        probe = self.tokenizer.encode("A b\n", add_special_tokens=False).ids
        self.drops_space = probe == self.tokenizer.encode("a  b", add_special_tokens=False).ids

    def __missing__(self, word: str | bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if (found := self.older.get(word)) is not None:
            self[word] = found
            return found
        text = word.decode() if isinstance(word, bytes) else word
        unfolded = text.isascii() or not self.drops_space  # keys of a folding tokenizer have folded ASCII
        if unfolded and text[-1:] in (".", ",") and text[:-1].lstrip(" ").isalpha():
            self[word] = found = self[word[:-1]] + self[word[-1:]]
            return found
        if unfolded and text.lstrip(" ").isalpha():
            # One piece: its merges are all that is left to do.  Of ASCII words only the space is written differently.
            spelled = text.replace(" ", SPACE) if text.isascii() else text.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [token.id for token in self.merges.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as bytes; none for a null or empty text."""
        if not text:
            return b""
        if self.drops_space:
            # bytes.lower() folds ASCII only, which the tokenizer would fold too.
            words = _MARKS.sub(b" ", text.encode().lower()).replace(b"\n", b" ").split(b" ")
        else:
            words = self._split(text)
        return b"".join(map(self.__getitem__, words))

    @staticmethod
    def _split(text: str) -> list[str]:
        runs = "  " in text or " \n" in text or "\n " in text or "\n\n" in text
        if runs or not text.replace("\n", " ").isprintable():
            return _CUTS.split(text)
        # Single spaces and line breaks only: plain replacements find the same places, faster.
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary file: later tasks of a worker find its words encoded already."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
