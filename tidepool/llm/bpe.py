"""Byte-level BPE encoding and decoding through a table of distinct words.

A text is cut before each space that starts a word, where the tokenizer never
joins characters.  Each distinct word of a task is encoded once; texts then
take the ids of their words by position.  Decoding takes the bytes of each id
from the vocabulary in the same way.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct words kept by a task at most; beyond it the table starts anew.
TABLE_WORDS = 100_000
#: Characters of a word that is looked up in parts; the parts of longer ones would hold their text twice.
SHORT_WORD = 40
#: Letters at the start of a word; also a few numerals, which isalpha tells apart.
LETTERS = re.compile(r" ?[^\W\d_]+")
#: A space after white space and before more or the end, where cutting would split a run.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
SAFE_CUT = re.compile(r"(?<!\s)(?= )|(?= \S)")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only hold more memory
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _special(path: str) -> re.Pattern | None:
    """Strings in a text that stand for one id of their own."""
    found = sorted((t.content for t in _tokenizer(path).get_added_tokens_decoder().values()), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, found)) + ")") if found else None


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, those from 256 on for the rest."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


CHARACTERS = {byte: character for character, byte in _byte_of_char().items()}


def _as_characters(word: str) -> str:
    """The word as a byte-level vocabulary writes it, one character for each byte."""
    return word.encode().decode("latin-1").translate(CHARACTERS)


@lru_cache(maxsize=2)
def pieces(path: str) -> list[bytes]:
    """The bytes of each id."""
    to_byte = _byte_of_char()
    vocabulary = _tokenizer(path).get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        out[number] = bytes(map(to_byte.__getitem__, piece)) if all(c in to_byte for c in piece) else piece.encode()
    return out


def split_words(text: str) -> list[str]:
    """Parts of the text that the tokenizer encodes independently of each other."""
    if INNER_SPACE.search(text):
        return SAFE_CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


@lru_cache(maxsize=2)
def _keeps_letters(path: str) -> bool:
    """Whether the tokenizer takes a run of letters, with the space before it, as one piece and unchanged."""
    tokenizer = _tokenizer(path)
    whole = lambda word: [(_as_characters(word), (0, len(word)))]
    return (tokenizer.normalizer is None and tokenizer.pre_tokenizer is not None
            and all(tokenizer.pre_tokenizer.pre_tokenize_str(word) == whole(word) for word in ("aBcÉ", " aBcÉ")))


class WordTable(dict[str, bytes]):
    """The ids of words as little-endian 32-bit numbers; a word is encoded when it is first looked up.

    Most words start with letters.  The merges apply to these directly, which
    costs a fraction of a call of the whole tokenizer, and what follows them,
    mostly punctuation, is a word of its own in the table.
    """

    def __init__(self, path: str):
        self.tokenizer, self.keeps_letters = _tokenizer(path), _keeps_letters(path)
        self.model, self.added = self.tokenizer.model, {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}

    def __missing__(self, word: str) -> bytes:
        start = LETTERS.match(word) if self.keeps_letters and len(word) <= SHORT_WORD and word not in self.added else None
        if not start or not start[0].lstrip(" ").isalpha():
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif start.end() < len(word):
            ids = self[start[0]] + self[word[start.end():]]
        else:
            ids = _packed([token.id for token in self.model.tokenize(_as_characters(word))])
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(texts: list[str | None], path: str, table: WordTable) -> list[bytes]:
    """The ids of each text as little-endian 32-bit numbers."""
    special, out = _special(path), []
    for text in texts:
        parts = special.split(text) if special and text and special.search(text) else [text or ""]
        words = []
        for k, part in enumerate(parts):
            words += [part] if k % 2 else split_words(part)
        out.append(b"".join(map(table.__getitem__, words)))
    return out


def encoded(text: Column, path: str) -> Column:
    """Token ids of the whole text, as little-endian unsigned 32-bit numbers in a binary.

    ``path``: a byte-level BPE file of the tokenizers library.  Special strings
    of the vocabulary become their own id.  A null text counts as empty.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(path)
        for texts in batches:
            yield pd.Series(encode_texts(texts.tolist(), path, table), dtype=object)

    return encode(text)


def _text(data: bytes, bytes_of: list[bytes]) -> str:
    return b"".join(map(bytes_of.__getitem__, np.frombuffer(data, "<u4").tolist())).decode("utf-8", "replace")


def encoded_and_checked(text: Column, path: str) -> Column:
    """Fields ids, as from :func:`encoded`, and decodes: whether they give the text again."""

    @F.pandas_udf("ids binary, decodes boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(path)
        for texts in batches:
            ids = encode_texts(texts.tolist(), path, table)
            same = [_text(i, pieces(path)) == (t or "") for i, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decodes": pd.Series(same, dtype=bool)})

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of ids as made by :func:`encoded`; bytes that are no UTF-8 become U+FFFD, null stays null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bytes_of = pieces(path)
        for column in batches:
            yield pd.Series([None if data is None else _text(data, bytes_of) for data in column], dtype=object)

    return decode(ids)
