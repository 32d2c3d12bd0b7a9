"""Byte-level byte-pair encoding from a tokenizer file: exact ids, decoding, and counts without ids.

The file is the JSON format of the public ``tokenizers`` library with a
byte-level BPE model.  A text is cut into pieces by the usual pattern, and each
piece is encoded on its own.  Encoding uses dynamic programming over prefixes;
counting merges pairs in a linked list.  Both keep the results of short pieces
in a bounded cache, since most words repeat.
"""

from __future__ import annotations

import heapq
import json
import math
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers cut text: contractions, then runs of letters, numbers, other signs, white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space before a visible character always begins a piece.
WORD_SPACE = re.compile(r" (?=[\S\x1c-\x1f])")
LOOSE_SPACE = re.compile(r" (?:\s|$)")
CACHE_ENTRIES = 450_000
CACHE_CHARS = 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Cache(dict):
    """Values computed on first use.  When full, entries not used again until it next fills are forgotten."""

    def __init__(self, make: Callable, entries: int):
        super().__init__()
        self.make, self.entries, self.older = make, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= CACHE_CHARS:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """A byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str, cache_entries: int | None = None):
        entries = cache_entries or CACHE_ENTRIES
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = (model["type"] == "BPE" and spec["normalizer"] is None and split["type"] == "ByteLevel"
                 and not split["add_prefix_space"] and split.get("use_regex", True)
                 and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                    "ignore_merges")))
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("only plain byte-level BPE tokenizer files are supported")
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        if len(self.parts) < len(merges):
            raise ValueError("two merges of the vocabulary make the same token")
        self.letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") \
            if self.added else None
        self.pieces = regex.compile(PIECES)
        to_byte = {c: b for b, c in enumerate(self.letters)}
        self.token_bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in self.ids.items()
                            if all(c in to_byte for c in t)}
        self.token_bytes |= {i: t.encode() for t, i in self.added.items()}
        self.suffixes = None
        self.fits = _Cache(lambda pair: self._compatible(*pair), entries)
        self.encoded_pieces = _Cache(lambda p: self._encode_piece(self._letters_of(p)), entries)
        self.counted_pieces = _Cache(lambda p: self._count_piece(self._letters_of(p)), entries)
        self.encoded, self.counted = _Cache(self._encode_chunk, entries), _Cache(self._count_chunk, entries)

    # Pieces

    def _sections(self, text: str) -> Iterator[tuple[int | None, str, list[str]]]:
        """Added tokens of the text, and between them its first chunk and the others without their leading space.

        No piece reaches across a space that stands before a visible character,
        so chunks cut there can be encoded and cached on their own.
        """
        for part in self.cut_added.split(text) if self.cut_added else [text]:
            if part in self.added:
                yield self.added[part], "", []
            elif part:
                first, *others = WORD_SPACE.split(part) if LOOSE_SPACE.search(part) else part.split(" ")
                yield None, first, others

    def _letters_of(self, piece: str) -> str:
        return "".join(map(self.letters.__getitem__, piece.encode("utf-8", "replace")))

    # Encoding

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the encoding of the two tokens' joined text is the two tokens.

        Goes back in time through the symbols that met at the border.  A pair
        of them that has a merge must have been due later than the merges that
        used up one of the two.
        """
        left_end = right_end = math.inf
        while True:
            due = self.rank.get((left, right), math.inf)
            if due < left_end and due <= right_end and due < math.inf:
                return False
            made_left = self.rank[self.parts[left]] if left in self.parts else -1
            made_right = self.rank[self.parts[right]] if right in self.parts else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_end, left = made_left, self.parts[left][1]
            else:
                right_end, right = made_right, self.parts[right][0]

    def _suffix_matches(self) -> ahocorasick.Automaton:
        """Finds all tokens that end at each position; tokens that their own text is not encoded as never occur."""
        found = ahocorasick.Automaton()
        for token in [*self.letters, *self.parts]:
            if self._count_piece(token) == 1:
                found.add_word(token, token)
        found.make_automaton()
        return found

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece: every prefix has one last token, the one compatible with the last token before it."""
        if self.suffixes is None:
            self.suffixes = self._suffix_matches()
        last: list[str | None] = [None] * len(piece)
        for end, token in self.suffixes.iter(piece):
            start = end - len(token)
            if last[end] is None and (start < 0 or self.fits[last[start], token]):
                last[end] = token
        out, end = [], len(piece) - 1
        while end >= 0:
            out.append(self.ids[last[end]])
            end -= len(last[end])
        return struct.pack(f"<{len(out)}I", *reversed(out))

    def _encode_chunk(self, chunk: str) -> bytes:
        first, *others = self.pieces.findall(" " + chunk)
        if not others:
            return self._encode_piece(self._letters_of(first))
        return self.encoded[first[1:]] + b"".join(map(self.encoded_pieces.__getitem__, others))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out = []
        for added, first, chunks in self._sections(text):
            if added is not None:
                out.append(struct.pack("<I", added))
            else:
                out += map(self.encoded_pieces.__getitem__, self.pieces.findall(first))
                out += map(self.encoded.__getitem__, chunks)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids packed by ``encode``; ids outside the vocabulary have no text."""
        get = self.token_bytes.get
        return b"".join([get(i, b"") for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")

    # Counting

    def _count_piece(self, piece: str) -> int:
        """Tokens of one piece: its letters less its merges, always merging the pair of lowest rank, leftmost first."""
        n = len(piece)
        symbols: list[str | None] = list(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank
        heap = [(r, i) for i in range(n - 1) if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or rank.get((symbols[i], symbols[j])) != r:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return n - merges

    def _count_chunk(self, chunk: str) -> int:
        first, *others = self.pieces.findall(" " + chunk)
        if not others:
            return self._count_piece(self._letters_of(first))
        return self.counted[first[1:]] + sum(map(self.counted_pieces.__getitem__, others))

    def count(self, text: str) -> int:
        """Number of tokens of the text; no ids are made."""
        total = 0
        for added, first, chunks in self._sections(text):
            total += added is not None
            total += sum(map(self.counted_pieces.__getitem__, self.pieces.findall(first)))
            total += sum(map(self.counted.__getitem__, chunks))
        return total


@lru_cache(maxsize=2)
def vocabulary(definition: str, cache_entries: int | None = None) -> BytePairs:
    """The vocabulary of a tokenizer definition, built once in each process."""
    return BytePairs(definition, cache_entries)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, a local one or one in any store that Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode(text: Column, definition: str, spark: SparkSession, cache_entries: int | None = None) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Added tokens of the file are recognised inside texts; none are added
    around them.  Null and empty texts have no ids (an empty value).  Fewer
    ``cache_entries`` save memory in the workers and cost time.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def packed_ids(texts: pd.Series) -> pd.Series:
        encode_text = vocabulary(shared.value, cache_entries).encode
        return pd.Series([encode_text(t) if t else b"" for t in texts], dtype=object)

    return packed_ids(text)


def decode(ids: Column, definition: str, spark: SparkSession) -> Column:
    """The text of a column of packed ids, special tokens included; null is read as no ids."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def text_of(packed: pd.Series) -> pd.Series:
        decode_ids = vocabulary(shared.value).decode
        return pd.Series([decode_ids(b) if b else "" for b in packed], dtype=object)

    return text_of(ids)


def count_tokens(text: Column, definition: str, spark: SparkSession) -> Column:
    """Number of tokens of a text column by merging alone; 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = vocabulary(shared.value).count
        return pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return tokens(text)
