"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Arrow hands a batch of texts over as one byte buffer with offsets. Splitting and
hashing work on slices of that buffer, so no Python string is made per word.
Texts longer than a slice are cut at white space and keep only their hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_GAP = re.compile(rb"[\x20\x09-\x0d]")
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a run of texts: hashes in order, the text each belongs to, and where each text's words begin."""

    hashes: np.ndarray
    text_of: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A 64-bit value per byte; A-Z share those of a-z, white space and the gap between texts have 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=1)
def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(WHITE_SPACE)] = True
    return table


def polynomial_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `length` powers of a fixed odd number, and as many of its inverse, modulo 2**64."""
    return _powers(1 << max(20, length.bit_length()))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow array of texts into runs of at most `limit` bytes (one text at least).

    Yields (first row, row after the last, bytes, offsets into them). Null texts are empty.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        end = min(end, n)
        yield at, end, raw[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


class Slice:
    """The words of one slice: runs without ASCII white space, never crossing from one text to the next.

    Prefix sums of a polynomial in the byte values give the hash of any piece
    of a word in constant time.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray) -> None:
        inside = ~_is_space()[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        tails = heads[heads > 0] - 1
        ends[tails] = inside[tails]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        powers, self._inverse = polynomial_powers(len(raw))
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_byte_values()[raw] * powers[: len(raw)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """64-bit hashes of the given pieces, A-Z lower-cased."""
        return mix((self._sums[stops] - self._sums[starts]) * self._inverse[starts])


def pieces(raw: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A slice as it is, or where it is a single text of over `limit` bytes, its pieces, cut at white space.

    A word's hash doesn't depend on its place, so the pieces have the words of the whole text.
    """
    if len(offsets) > 2 or len(raw) <= limit:
        yield raw, offsets
        return
    at = 0
    while at < len(raw):
        gap = _GAP.search(memoryview(raw), at + limit)
        end = gap.end() if gap else len(raw)
        yield raw[at:end], np.array([0, end - at])
        at = end


def words_of(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Hashes of the words of each text in a slice."""
    hashes, text_of = [], []
    for piece, bounds in pieces(raw, offsets):
        part = Slice(piece, bounds)
        hashes.append(part.hash(part.starts, part.stops))
        text_of.append(part.text_of)
    owners = np.concatenate(text_of)
    return Words(np.concatenate(hashes), owners, np.searchsorted(owners, np.arange(len(offsets))))


def shingles_of(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words, with their texts; a shorter text is one run of all its words."""
    hashes, text_of, first = words
    counts = np.diff(first)
    total = len(hashes)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(total, dtype=np.uint64)
    place = np.arange(total) - first[text_of]
    left = counts[text_of] - place
    for k in range(width):
        part = np.zeros(total, dtype=np.uint64)
        part[: total - k] = hashes[k:]
        part[left <= k] = 0
        run = mix(run * np.uint64(_BASE) + part + np.uint64(k + 1))
    whole = (left >= width) | ((place == 0) & (counts[text_of] < width))
    return run[whole], text_of[whole]
