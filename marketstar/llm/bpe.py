"""Byte-pair encoding and decoding of whole texts with a given word vocabulary.

Merges are found with a segment tree over the ranks of a word's adjacent
pairs: the root holds the leftmost pair of the lowest rank, a merge updates
three leaves and the nodes above them, until no pair can be merged. Trees of
words of similar length are stacked in one numpy array and advance together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Python's split() also splits at these, which the vocabulary's rules treat as text.
_NOT_SPACE = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_NONE = np.iinfo(np.int64).max
#: Tree leaves and new chunks handled at once, chunks and words remembered per worker, and bytes of text per returned batch.
LEAVES, LEARNED, REMEMBERED, BATCH_BYTES = 1 << 20, 1 << 13, 400_000, 1 << 20


class WordBpe:
    """Encoder and decoder for a vocabulary file with word ends and byte-level characters."""

    def __init__(self, vocabulary: str) -> None:
        """vocabulary: the content of the JSON file."""
        rules = Tokenizer.from_str(vocabulary)
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        content = json.loads(vocabulary)
        model = content["model"]
        ids: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        self._inner = np.full(512, -1, dtype=np.int64)
        self._last = self._inner.copy()
        for token, i in ids.items():
            if len(token) == 1:
                self._inner[ord(token)] = i
                self._last[ord(token)] = ids[token + self._end]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        keys = np.array([self._key(ids[a], ids[b]) for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        #: Packed ids of chunks of text, and of the normalized words that many chunks share.
        self._known: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    @staticmethod
    def _key(left, right):
        return left << 20 | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids; -1 if the pair never merges."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each non-empty word of byte-level characters, packed as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        widths = np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for bits in np.unique(widths):
            rows = np.flatnonzero(widths == bits)
            step = max(1, LEAVES >> int(bits))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                packed, ends = self._merge([words[i] for i in part], sizes[part], int(bits))
                start = 0
                for i, end in zip(part.tolist(), (ends * 4).tolist(), strict=True):
                    out[i] = packed[start:end]
                    start = end
        return out

    def _merge(self, words: list[str], sizes: np.ndarray, bits: int) -> tuple[bytes, np.ndarray]:
        """Merge the words' pairs in one stack of trees of 2**bits leaves: all tokens, and where each word's end."""
        n, width = len(words), 1 << bits
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        filled = np.arange(width) < sizes[:, None]
        symbols = np.full((n, width + 1), -1, dtype=np.int64)  # the last column stands for "no neighbour"
        symbols[:, :width][filled] = self._inner[letters]
        symbols[np.arange(n), sizes - 1] = self._last[letters[np.cumsum(sizes) - 1]]
        following = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), width)
        following[np.arange(n), sizes - 1] = width
        preceding = np.tile(np.r_[width, np.arange(width)], (n, 1))
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        rank = self._rank(symbols[:, : width - 1], symbols[:, 1:width])
        places = np.arange(width - 1)
        tree[:, width:-1] = np.where((rank >= 0) & filled[:, 1:], rank << bits | places, _NONE)
        for level in range(bits - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            best = tree[rows, 1]
            left = best & (width - 1)
            right = following[rows, left]
            after, before = following[rows, right], preceding[rows, left]
            symbols[rows, left] = self._merged[best >> bits]
            symbols[rows, right] = -1
            following[rows, left] = after
            preceding[rows, after] = left
            tree[rows, width + right] = _NONE
            for first, second, place in ((left, after, left), (before, left, before)):
                there = np.flatnonzero((first < width) & (second < width))
                r, p = rows[there], place[there]
                rank = self._rank(symbols[r, first[there]], symbols[r, second[there]])
                tree[r, width + p] = np.where(rank >= 0, rank << bits | p, _NONE)
            gone = np.flatnonzero(after == width)
            tree[rows[gone], width + left[gone]] = _NONE
            changed = np.concatenate([left, right, np.where(before < width, before, left)]) + width
            thrice = np.tile(rows, 3)
            for _ in range(bits):
                changed >>= 1
                tree[thrice, changed] = np.minimum(tree[thrice, 2 * changed], tree[thrice, 2 * changed + 1])
            rows = rows[tree[rows, 1] != _NONE]
        symbols = symbols[:, :width]
        kept = symbols >= 0
        return symbols[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1))

    def _learn(self, new: list[str]) -> None:
        """Encode new chunks of text without white space, and remember them."""
        line = self._normalize(" ".join(new))
        ends = np.cumsum([len(x) + 1 for x in line.split(" ")])
        pieces = self._split(line)
        words, places = [word for word, _ in pieces], [span[0] for _, span in pieces]
        unseen = list(set(words).difference(self._words))
        self._words.update(zip(unseen, self.encode_words(unseen), strict=True))
        encoded = [self._words[word] for word in words]
        start = 0
        for chunk, end in zip(new, np.searchsorted(places, ends).tolist(), strict=True):
            self._known[chunk] = encoded[start] if end == start + 1 else b"".join(encoded[start:end])
            start = end

    def encode_and_decode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed ids of each text, and the text they decode to."""
        for remembered in (self._known, self._words):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        parts = []
        for text in texts:
            found, at = [], 0
            for match in self._special.finditer(text):
                found += [*self._chunks(text[at : match.start()]), match[0]]
                at = match.end()
            parts.append(found + self._chunks(text[at:]))
        for token, i in self.special.items():
            self._known[token] = np.array([i], dtype="<u4").tobytes()
        new = list(set().union(*parts).difference(self._known))
        for at in range(0, len(new), LEARNED):
            self._learn(new[at : at + LEARNED])
        ids = [b"".join(map(self._known.__getitem__, part)) for part in parts]
        return ids, [" ".join(map(self.tokens.__getitem__, np.frombuffer(x, dtype="<u4").tolist())) for x in ids]

    @staticmethod
    def _chunks(text: str) -> list[str]:
        return [x for x in _SPACE.split(text) if x] if _NOT_SPACE.search(text) else text.split()


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordBpe:
    """The encoder of this worker process, which keeps its words from one task to the next."""
    return WordBpe(vocabulary)


def encode_documents(documents: DataFrame, vocabulary: str | os.PathLike | None = None) -> DataFrame:
    """Token ids of each document's whole text, and the text decoded from them.

    Returns doc_id, ``ids`` (little-endian unsigned 32-bit integers, as token
    shards store them) and ``decoded``. A null or empty text has no ids and
    decodes to an empty text. Repeated rows are encoded one by one; the
    documents' other columns are dropped. vocabulary: the JSON file, by
    default the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    content = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(content)
        for batch in batches:
            keys, texts = batch.column(0).cast(pa.int64()), batch.column(1).fill_null("")
            start = size = 0
            for i in range(len(texts)):
                size += len(texts[i].as_buffer() or b"")
                if size >= BATCH_BYTES or i == len(texts) - 1:
                    ids, decoded = bpe.encode_and_decode(texts[start : i + 1].to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [keys[start : i + 1], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                        ["doc_id", "ids", "decoded"],
                    )
                    start, size = i + 1, 0

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
