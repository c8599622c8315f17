"""Exact token ids of whole texts from a word-wise cache.

A byte-pair tokenizer never merges across the start of a word, so a text's ids
are those of its pieces, each encoded once and remembered as bytes.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_DOUBLE_SPACE = re.compile(r"\s\s|[^\S \n]")
_PIECES = re.compile(r"\s*\S+|\s+")
#: Words of Latin letters alone, which no vocabulary splits before merging bytes.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Remembered pieces per worker process; beyond it the cache starts anew (about 250 MB).
CACHE_PIECES = 1_000_000


class _ByteMarks(dict):
    """Maps a character's code to the characters that stand for its UTF-8 bytes in the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = marks = "".join(piece for piece, _ in self._split(chr(code)))
        return marks


class CachedTokenizer(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers.

    Keys are pieces after a single space, pieces that begin with a line break,
    or, after a NUL mark, pieces taken as they are.
    """

    def __init__(self, path: str):
        self._path = path
        self._tokenizer = Tokenizer.from_file(path)
        #: Texts that may hold a special token's string are encoded whole, as it counts as that token.
        self._special = os.path.commonprefix([token.content for token in self._tokenizer.get_added_tokens_decoder().values()] or ["\0"])
        #: Whether texts are lower-cased and white space only separates words.
        self._drops_space = self._ids(" A\n") == self._ids("a")
        self._marks = _ByteMarks(self._tokenizer)
        self._space = "" if self._drops_space else self._marks[ord(" ")]
        self._merge = self._tokenizer.model.tokenize
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]

    def __reduce__(self):
        return CachedTokenizer, (self._path,)

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        if key[-1:] in (".", ",") and key[-2:-1].lower()[-1:].isalpha():  # never merged with the letters before
            self[key] = ids = self[key[:-1]] + self["\0" + key[-1]]
            return ids
        if _LETTERS.fullmatch(key) and not (self._drops_space and key.lower() != key):
            merged = self._merge(self._space + key.translate(self._marks))
            self[key] = ids = b"".join([self._bytes[token.id] for token in merged])
            return ids
        if key[:1] == "\0":
            text = key[1:]
        else:
            text = key if self._drops_space or key[:1] == "\n" else " " + key
        self[key] = ids = self._ids(text)
        return ids

    def encode(self, text: str) -> bytes:
        """The library's ids of the whole text; none are added at its ends."""
        if "\0" in text or self._special in text:
            return self._ids(text)
        if self._drops_space:
            # bytes lower A-Z alone, so that words are remembered once, however they are capitalized
            return b"".join(map(self.__getitem__, text.encode().lower().decode().replace("\n", " ").split(" ")))
        if _DOUBLE_SPACE.search(text):
            pieces = ["\0" + piece for piece in _PIECES.findall(text)]
        else:
            pieces = text.replace("\n", " \n").split(" ")
            pieces[0] = "\0" + pieces[0]
        return b"".join(map(self.__getitem__, pieces))


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A broadcast tokenizer for a vocabulary file that every executor can read.

    A worker process keeps the value of a broadcast variable from task to task,
    and with it the cache.
    """
    return spark.sparkContext.broadcast(CachedTokenizer(path))
