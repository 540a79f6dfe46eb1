"""Find benchmark items inside documents, so that a model is not trained on its own tests.

A short item in a long document has a tiny Jaccard similarity with it, which
MinHash can't see. Items are therefore partitioned by size, and each document
is read in overlapping windows that fit the partition: an item contained in the
document then makes up a good part of some window. Windows and items with an
equal minimum under any of the hash functions are candidates, which exact
containment of the item's shingles in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import shared_folder
from marketstar.llm.words import mix, shingles_of, slices, words_of

#: Hash functions. A window that holds 0.75 of an item is at least 0.17 similar to it, so that one in 10^5 is missed.
HASHES = 64
#: About as many items, and bytes of their texts, are in an index; more are searched for in several passes over the documents.
ITEMS_PER_PASS, BYTES_PER_PASS = 50_000, 32 << 20
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_FILTER_BITS = 20


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By slice: the first row, the shingles of all texts in order, and where each text's begin."""
    for at, _, raw, offsets in slices(texts):
        shingles, text_of = shingles_of(words_of(raw, offsets))
        yield at, shingles, np.searchsorted(text_of, np.arange(len(offsets)))


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The shingle that each hash function maps lowest."""
    return shingles[np.argmin(mix(shingles[None, :] ^ _SEEDS[:, None]), axis=1)]


class ItemIndex:
    """Benchmark items by size partition and MinHash value."""

    def __init__(self, items: list[np.ndarray]) -> None:
        """items: the distinct shingles of each item; empty ones are never found."""
        self.items = items
        keys, owners, minima = [], [], []
        self.partitions: set[int] = set()
        for i, shingles in enumerate(items):
            if len(shingles):
                partition = int(len(shingles)).bit_length()
                self.partitions.add(partition)
                lowest = _minima(shingles)
                keys.append(self._keys(partition, lowest))
                minima.append(lowest)
                owners.append(np.full(HASHES, i))
        none = [np.zeros(0, np.uint64)]
        keys, owners = np.concatenate(keys or none), np.concatenate(owners or none).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self._sorted, self._owners = keys[order], owners[order]
        self._minima = np.unique(np.concatenate(minima or none))
        self._filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._filter[self._minima >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _keys(partition: int, lowest: np.ndarray) -> np.ndarray:
        return mix(lowest + _SEEDS * np.uint64(partition * 2 + 1))

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Where a shingle stands that is some item's minimum: only windows around these can match."""
        maybe = np.flatnonzero(self._filter[shingles >> np.uint64(64 - _FILTER_BITS)])
        if not len(maybe):
            return maybe
        at = np.minimum(np.searchsorted(self._minima, shingles[maybe]), len(self._minima) - 1)
        return maybe[self._minima[at] == shingles[maybe]]

    def candidates(self, document: np.ndarray, places: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of the document's shingles."""
        found: set[int] = set()
        for partition in self.partitions:
            step = 1 << partition  # no item of the partition has more shingles
            windows = np.unique(np.concatenate([places // step, np.maximum(places // step - 1, 0)]))
            for w in windows.tolist():
                keys = self._keys(partition, _minima(document[w * step : (w + 2) * step]))
                first, last = np.searchsorted(self._sorted, keys), np.searchsorted(self._sorted, keys, side="right")
                for k in np.flatnonzero(last > first).tolist():
                    found.update(self._owners[first[k] : last[k]].tolist())
        return found


def _search(documents: DataFrame, items: pa.Table, percent: int) -> DataFrame:
    ids = items["item_id"].to_pylist()
    texts = items["text"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [np.unique(s[first[i] : first[i + 1]]) for _, s, first in _shingles(texts) for i in range(len(first) - 1)]
        index = ItemIndex(sets)
        for batch in batches:
            rows: list[tuple[int, int, float]] = []
            for at, shingles, first in _shingles(batch.column(1)):
                places = index.places(shingles)
                owner = np.searchsorted(first, places, side="right") - 1
                for i in np.unique(owner).tolist():
                    document = shingles[first[i] : first[i + 1]]
                    own = np.unique(document)
                    for k in sorted(index.candidates(document, places[owner == i] - first[i])):
                        item = index.items[k]
                        common = int((own[np.minimum(np.searchsorted(own, item), len(own) - 1)] == item).sum())
                        if 100 * common >= percent * len(item):
                            rows.append((at + i, ids[k], common / len(item)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())).cast(pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.float64()),
                ],
                ["doc_id", "item_id", "containment"],
            )

    return documents.mapInArrow(search, "doc_id long, item_id long, containment double")


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, item_id, containment) for each item of which a document holds at least `percent` of the shingles.

    Shingles are five lower-cased words; an item with fewer words is found
    only in a text of exactly these words. Null, empty and blank texts match
    nothing. Repeated documents give repeated pairs, repeated items don't. Other
    columns are dropped. Only one pass's items are ever held at once: each pass
    over the documents is finished before the next one's items are fetched.
    """
    shared_folder(documents.sparkSession)
    documents = documents.select("doc_id", F.lower("text").alias("text"))
    benchmark = benchmark.select("item_id", F.lower("text").alias("text")).distinct()
    items, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-items // ITEMS_PER_PASS), -(-size // BYTES_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(documents, benchmark.where(part == i).toArrow(), percent).checkpoint() for i in range(passes)]
    return reduce(DataFrame.union, found)
