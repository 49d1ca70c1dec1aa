"""Byte-level BPE of single words, shared by encoding and packing.

A text is cut at single spaces that stand between two characters other than
white space.  The split pattern always starts a new match there, so the words
can be encoded one by one and their ids joined.  Words repeat a lot, which
makes a dictionary of encoded words far quicker than encoding whole texts.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class BesideSpace(Exception):
    """A text was cut at a space that stands beside other white space."""


def quick_words(text: str) -> list[str]:
    """``text`` cut at every space, which is nearly always safe; see :func:`beside_space`.

    A word stands for the piece that begins with the space before it.  The first
    has none, and is marked by a space of its own.
    """
    found = text.split(" ")
    found[0] = " " + found[0]
    return found


def safe_words(text: str) -> list[str]:
    """Like :func:`quick_words`, but no match of the split pattern crosses a cut."""
    found = _SAFE_SPACE.split(text)
    found[0] = " " + found[0]
    return found


def piece_of(word: str) -> str:
    """The part of the text that a word stands for."""
    return word[1:] if word[:1] == " " else " " + word


def beside_space(word: str) -> bool:
    """Whether a quick cut at either end of this word may lie within white space."""
    piece = piece_of(word)
    return piece[1:2].isspace() or piece[-1:].isspace()


def share_ranks(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The rank file's bytes (under 1 MB) for every executor, which need not hold the file itself.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """Tokens such as the end-of-text mark that stand for themselves in a text, with their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def byte_pair_encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(content), special_tokens={}
    )


class EncodedWords(dict):
    """Word to the little-endian 32-bit ids of its tokens; words beside white space are never kept."""

    LIMIT = 400_000

    def __init__(self, content: bytes):
        super().__init__()
        self._encode = byte_pair_encoding(content).encode_ordinary

    def encode(self, word: str) -> bytes:
        found = self._encode(piece_of(word))
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: str) -> bytes:
        if beside_space(word):
            raise BesideSpace
        ids = self.encode(word)
        if len(self) >= self.LIMIT:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def with_added(self, text: str, added: dict[str, int]) -> bytes:
        """The ids of a whole text in which added tokens have their own ids."""
        if not any(token in text for token in added):
            return self.of(text)
        parts = re.split("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")", text)
        return b"".join(struct.pack("<I", added[p]) if p in added else self.of(p) for p in parts)

    def of(self, text: str) -> bytes:
        """The ids of a whole text, all of it taken as ordinary text."""
        try:
            return b"".join(map(self.__getitem__, quick_words(text)))
        except BesideSpace:
            return b"".join(self.encode(w) if beside_space(w) else self[w] for w in safe_words(text))
