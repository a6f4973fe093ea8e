"""Token ids of whole texts, word by word from a cache.

The vocabularies supported here drop white space before they merge bytes, so a text's ids are
those of its words in a row. Most words of a corpus repeat: each worker keeps the ids of words it
has met, which is many times faster than tokenizing every text anew.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from functools import lru_cache
from itertools import count
from string import punctuation
from struct import pack

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words kept in a worker before it starts over.
CACHED_WORDS = 1_000_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters of Western Europe, then ASCII punctuation: the vocabulary splits such words just there.
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]*)([!-/:-@\[-`{{-~]*)")
_PUNCTUATION = punctuation.encode()
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


@lru_cache(maxsize=1)
def _byte_letters() -> str:
    """Byte-level vocabularies write each byte as one letter: printable ones as they are, the rest from 256 on."""
    others = count(256)
    return "".join(chr(b if b in _PRINTABLE else next(others)) for b in range(256))


def _as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Parts(dict):
    """Ids of letters or punctuation that the vocabulary doesn't split further, lower-case UTF-8."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, part: bytes) -> bytes:
        letters, _ = charmap_decode(part, "strict", _byte_letters())
        ids = self[part] = _as_bytes([t.id for t in self.tokenize(letters)]) if part else b""
        return ids


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, worked out on first use."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.parts = _Parts(self.tokenizer)
        self.whole = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def split(self, text: bytes) -> list[bytes]:
        """Words in lower-case ASCII, so that fewer differ. Special tokens count only as written, so texts with one stay as they are."""
        lower = text.lower()
        return (text if any(token in lower for token in self.whole) else lower).split()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(self.parts) >= CACHED_WORDS:
            self.parts.clear()
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha():
            ids = self.parts[letters.lower()] + self.parts[word[len(letters) :]]
        else:
            text = word.decode("utf-8", "replace")
            if plain := _PLAIN_WORD.fullmatch(text):
                ids = self.parts[plain[1].lower().encode()] + self.parts[plain[2].encode()]
            else:
                ids = _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _words(definition: str) -> _Words:
    return _Words(definition)


class WordTokenizer:
    """Tokenizer for use inside Spark tasks.

    ``path`` names a definition file of the ``tokenizers`` library on the machine of the Spark
    driver. Its text, a few megabytes whatever the corpus, is broadcast. The vocabulary must be a
    lower-casing, byte-level one that splits at white space.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text, four bytes each; none for a null text."""
        words = _words(self.definition.value)
        return b"".join(map(words.__getitem__, words.split(text or b"")))
