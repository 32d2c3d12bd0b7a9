"""Word shingles and MinHash signatures of many texts at once, with NumPy.

A word is a run of ASCII letters and digits or non-ASCII characters, with A-Z
lower-cased.  A shingle is five words in a row; a text of one to four words is
one shingle, and a text without words has none.  Texts are joined into one
byte buffer and every step works on whole arrays, so the cost is a few passes
over the bytes whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH = 5
HASHES = 125
ROWS_PER_BAND = 5

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                    for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(WIDTH)], dtype=np.uint64)
_BATCH_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the index of the first word of each text (plus the end)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    codes = np.frombuffer(b"\0".join([b"", *raw, b""]).translate(_WORD_BYTES), dtype=np.uint8)
    edges = np.flatnonzero(np.diff((codes != 0).view(np.int8))) + 1
    starts, stops = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(codes), _BASE, dtype=np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers, dtype=np.uint64)])
    inverse = np.cumprod(np.full(len(codes), pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    words = mix((total[stops] - total[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
    return words, np.concatenate([[0], np.searchsorted(starts, ends)])


def batches(texts: Sequence[str]) -> Iterator[slice]:
    """Consecutive slices of a few hundred kilobytes of text; a longer text has a slice of its own."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > _BATCH_BYTES:
            yield slice(first, i)
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield slice(first, len(texts))


def shingle(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(shingle hashes, first shingle of each text plus the end, word counts, hash of each text's word sequence)."""
    words, first = _word_hashes(texts)
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(WIDTH, dtype=np.uint64)])
    n = np.where(counts >= WIDTH, counts - WIDTH + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(len(counts)), n)
    at = first[:-1][owner] + np.arange(offsets[-1]) - offsets[:-1][owner]
    length = np.minimum(counts, WIDTH)[owner]
    out = length.astype(np.uint64)
    for k in range(WIDTH):
        out += np.where(k < length, padded[at + k], np.uint64(0)) * _PLACE[k]
    out = mix(out)
    place = mix(np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], counts).astype(np.uint64))
    running = np.concatenate([[np.uint64(0)], np.cumsum(words * (place | np.uint64(1)), dtype=np.uint64)])
    return out, offsets, counts, mix(running[first[1:]] - running[first[:-1]])


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (texts x bands, int64) and one-byte MinHash values (texts x HASHES); every text needs a shingle."""
    low = np.empty((len(offsets) - 1, HASHES), dtype=np.uint64)
    for k, a in enumerate(_multipliers()):
        low[:, k] = np.minimum.reduceat(hashes * a, offsets[:-1])
    low = mix(low)
    grouped = low.reshape(len(low), HASHES // ROWS_PER_BAND, ROWS_PER_BAND)
    bands = mix((grouped * _PLACE[:ROWS_PER_BAND]).sum(axis=2, dtype=np.uint64)
                + np.arange(grouped.shape[1], dtype=np.uint64))
    return bands.view(np.int64), (low >> np.uint64(56)).astype(np.uint8)
