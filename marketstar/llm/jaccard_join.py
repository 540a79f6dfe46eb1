"""Near-duplicate documents by an exact similarity join on word shingles.

The join treats sets by size. Of a small set, all subsets large enough to prove
a link are enumerated, and equal subsets are links. Large sets are entered into
inverted lists under their rarest shingles, the lists are scanned for
candidates, and candidates are compared. The boundary between the two is where
enumerating begins to cost more than scanning, given the sizes in the corpus.

A list of many near copies is not expanded into pairs: each member is compared
with the list's first one, and the distances found that way rule out most other
pairs, as the Jaccard distance obeys the triangle inequality.

Every set has a parity sketch, about a twentieth of its size. Two sketches prove
a least distance between their sets, so that whole sets are only fetched and
compared where a link is still possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.components import connect
from marketstar.llm.scratch import Scratch
from marketstar.llm.words import mix, shingles_of, slices, words_of

WIDTH = 5
#: Shingles are counted over the whole corpus by this many of their hash values, to order them from rare to common.
#: The counts only order: any number of values gives the same links.
COUNTED_VALUES = 1 << 21
#: Largest set that may be enumerated; the cost decides below it.
MOST_ENUMERATED = 16
#: Distances up to this one link; the margin covers rounding, as whole sets decide.
LINKED = 0.25 + 1e-9


def needed_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share to link: intersection at least 0.75 of the union."""
    return -(-3 * (a + b) // 7)


def partner_sizes(n: int) -> range:
    """Sizes of sets that can link with one of size n."""
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def rare_count(n):
    """How many of its rarest shingles a set is listed under: two linked sets then share a list."""
    return n - (3 * n + 3) // 4 + 1


def enumerated_subsets(n: int) -> int:
    return sum(comb(n, needed_overlap(n, m)) for m in partner_sizes(n))


def choose_boundary(sets_by_size: dict[int, int]) -> int:
    """The largest set size to enumerate, at the least total cost in keys and shingles read.

    A listed set costs its list entries and, as its candidates are compared,
    one more reading of its shingles. Sets that can link across the boundary pay both ways.
    """

    def cost(boundary: int) -> int:
        return sum(
            count * ((n <= boundary) * enumerated_subsets(n) + (4 * n >= 3 * (boundary + 1)) * (rare_count(n) + n))
            for n, count in sets_by_size.items()
        )

    return min(range(MOST_ENUMERATED + 1), key=cost)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slice by slice: the first row, all distinct shingles by row and value, and where each row's begin."""
    for at, _, raw, offsets in slices(texts):
        shingles, text_of = shingles_of(words_of(raw, offsets), WIDTH)
        order = np.lexsort((shingles, text_of))
        shingles, text_of = shingles[order], text_of[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
        yield at, shingles[new], np.searchsorted(text_of[new], np.arange(len(offsets)))


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each set."""
    sums = np.zeros((len(shingles) + 1, 2), dtype=np.uint64)
    np.cumsum(np.stack([shingles, mix(shingles + np.uint64(1))], axis=1), axis=0, out=sums[1:])
    content = (sums[first[1:]] - sums[first[:-1]]).tobytes()
    return [content[i : i + 16] for i in range(0, len(content), 16)]


def parity_sketches(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles fall on each of 2 to 4 bits a shingle.

    The number of bits is a power of two, so that a sketch folds to the length of a shorter one.
    """
    sizes = np.diff(first)
    lengths = np.maximum(64, 2 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(lengths)
    within = (shingles & np.repeat(lengths - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(within + np.repeat(ends - lengths, sizes), minlength=int(lengths.sum())) & 1
    packed = np.packbits(odd.astype(np.uint8)).tobytes()
    return [packed[(end - length) // 8 : end // 8] for end, length in zip(ends.tolist(), lengths.tolist())]


def least_distance(n: int, m: int, x: bytes, y: bytes) -> float:
    """A lower bound of the Jaccard distance of two sets, from their sizes and sketches.

    Each bit in which the sketches differ takes a shingle that only one of the sets has.
    """
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    differing = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short
    apart = max(int(np.bitwise_count(differing).sum()), abs(n - m))
    return 2 * apart / (n + m + apart)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for _, shingles, first in shingle_sets(batch.column(1)):
            sizes.append(np.diff(first))
            digests += _set_ids(shingles, first)
            sketches += parity_sketches(shingles, first)
        columns = [
            batch.column(0).cast(pa.int64()),
            pa.array(np.concatenate(sizes or [np.zeros(0, np.int64)])),
            pa.array(digests, pa.binary()),
            pa.array(sketches, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "sketch"])


def _value(shingles: np.ndarray) -> np.ndarray:
    """The hash value that a shingle is counted under."""
    return (shingles >> np.uint64(40)).astype(np.int64) & (COUNTED_VALUES - 1)


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the task have a shingle with each hash value."""
    counts = np.zeros(COUNTED_VALUES, dtype=np.int32)
    for batch in batches:
        for _, shingles, _ in shingle_sets(batch.column(0)):
            values, times = np.unique(_value(shingles), return_counts=True)
            counts[values] += times.astype(np.int32)
    found = np.flatnonzero(counts)
    for at in range(0, len(found), 1 << 16):
        some = found[at : at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["value", "count"])


def commonness(documents: DataFrame) -> np.ndarray:
    """For each hash value of shingles, how many texts of the corpus have it: a table of fixed size."""
    counts = documents.select("text").mapInArrow(_count_values, "value int, count int")
    counts = counts.groupBy("value").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(COUNTED_VALUES, dtype=np.int64)
    table[counts["value"].to_numpy()] = counts["count"].to_numpy()
    return np.minimum(table, np.iinfo(np.int32).max).astype(np.int32)


def _subset_keys(shingles: list[int]) -> Iterator[tuple[int, int]]:
    """(key, smaller size) for every subset that proves a link with a set of some size."""
    n = len(shingles)
    for m in partner_sizes(n):
        seed = (min(n, m) << 32 | max(n, m)) * 0x9E3779B97F4A7C15
        subsets = list(combinations(shingles, needed_overlap(n, m)))
        keys = np.full(len(subsets), seed % (1 << 64), dtype=np.uint64)
        for column in np.array(subsets, dtype=np.uint64).T:
            keys = mix(keys * np.uint64(31) + column)
        yield from ((int(k), min(n, m)) for k in keys.view(np.int64))


def _keys(documents: DataFrame, common: np.ndarray, boundary: int) -> DataFrame:
    """Keys under which documents can meet: (key, doc_id, n, least).

    ``least`` is 0 for a list entry. For a subset it is the smaller of the two
    sizes it is meant for: a set of that size links with every other one under the key.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seen = batch.column(0).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False), set()
            for at, shingles, first in shingle_sets(batch.column(1)):
                sizes = np.diff(first)
                fresh = np.zeros(len(sizes), dtype=bool)  # equal sets of a batch need to meet others only once
                for i, digest in enumerate(_set_ids(shingles, first)):
                    if digest not in seen:
                        seen.add(digest)
                        fresh[i] = True
                small = fresh & (sizes > 0) & (sizes <= boundary)
                listed = fresh & (4 * sizes >= 3 * (boundary + 1))
                row_of = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((shingles, common[_value(shingles)], row_of))
                rare = listed[row_of] & (np.arange(len(shingles)) - first[row_of] < rare_count(sizes)[row_of])
                rows = row_of[rare]
                more = [
                    (key, i, least)
                    for i in np.flatnonzero(small).tolist()
                    for key, least in _subset_keys(shingles[first[i] : first[i + 1]].tolist())
                ]
                extra = np.array(more, dtype=np.int64).reshape(-1, 3)
                rows = np.concatenate([rows, extra[:, 1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([shingles[order][rare].view(np.int64), extra[:, 0]])),
                        pa.array(ids[at + rows]),
                        pa.array(sizes[rows].astype(np.int32)),
                        pa.array(np.concatenate([np.zeros(int(rare.sum()), np.int64), extra[:, 2]]).astype(np.int32)),
                    ],
                    ["key", "doc_id", "n", "least"],
                )

    return documents.mapInArrow(keys, "key long, doc_id long, n int, least int")


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, shingles, first in shingle_sets(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at : at + len(first) - 1].cast(pa.int64()), lists], ["doc_id", "shingles"]
            )


def _least_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least = [least_distance(*row) for row in zip(*(column.to_pylist() for column in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(least, pa.float64())], ["a", "b", "least"])


def _compare(pairs: DataFrame, profile: DataFrame, documents: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, b, least, most, linked) for pairs of documents: bounds of their distance, exact ones where they may link."""
    x = profile.select(F.col("doc_id").alias("a"), F.col("n").alias("n"), F.col("sketch").alias("x"))
    y = profile.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("y"))
    sketched = pairs.join(x, "a").join(y, "b").where("n > 0 and m > 0").select("a", "b", "n", "m", "x", "y")
    rough = scratch.keep(sketched.mapInArrow(_least_distances, "a long, b long, least double"))
    near = scratch.keep(rough.where(F.col("least") <= LINKED).select("a", "b").distinct())

    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = scratch.keep(documents.join(ids, "doc_id", "left_semi").mapInArrow(_as_sets, "doc_id long, shingles array<long>"))
    scratch.release()
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    whole = near.join(x, "a").join(y, "b").select(
        "a", "b", (F.size("x") + F.size("y")).alias("sum"), F.size(F.array_intersect("x", "y")).alias("both")
    )
    distance = 1 - F.col("both") / (F.col("sum") - F.col("both"))
    exact = scratch.keep(whole.select("a", "b", distance.alias("least"), (7 * F.col("both") >= 3 * F.col("sum")).alias("linked")))
    scratch.release()
    far = rough.where(F.col("least") > LINKED).select("a", "b", "least", F.lit(1.0).alias("most"), F.lit(False).alias("linked"))
    return far.union(exact.select("a", "b", "least", F.col("least").alias("most"), "linked"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link if they share at least 0.75 of the union of their
    distinct five-word shingles, A-Z lower-cased. A shorter text is one shingle
    of all its words. Null, empty and blank texts have none and stay alone.
    Rows that share a doc_id are one document with several texts, whose links
    all count. Other columns of the documents are dropped.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    with Scratch(spark) as scratch:
        profile = scratch.keep(documents.mapInArrow(_profile, "doc_id long, n long, digest binary, sketch binary"))
        # Equal sets are one class, spoken for by the smallest doc_id.
        classes = profile.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("class"), F.first("n").alias("n"))
        members = scratch.keep(profile.join(classes.drop("n"), "digest", "left").select("doc_id", "n", "class"))
        sizes = classes.where(F.col("n") <= 2 * MOST_ENUMERATED).groupBy("n").count()
        boundary = choose_boundary({row["n"]: row["count"] for row in sizes.collect()})

        # One head for many lists means few different comparisons; under a subset key it must be of the smaller size.
        by_key = "partition by key order by if(least = 0, 0, n), doc_id rows between unbounded preceding and unbounded following"
        met = _keys(documents, commonness(documents), boundary).selectExpr(
            "doc_id", "least", f"first(struct(n, doc_id)) over ({by_key}) as head"
        )
        met = met.where("doc_id <> head.doc_id and (least = 0 or head.n = least)")
        met = met.groupBy("doc_id", F.col("head.doc_id").alias("head")).agg(
            F.count_if(F.col("least") == 0).alias("lists"), (F.max("least") > 0).alias("sure")
        )
        class_of = members.where("class is not null").select("doc_id", "class")
        met = met.join(class_of, "doc_id").withColumnRenamed("class", "a")
        met = met.join(class_of.select(F.col("doc_id").alias("head"), F.col("class").alias("b")), "head")
        met = scratch.keep(met.where("a <> b").select("doc_id", "a", "b", "lists", "sure"))

        scratch.release()
        compared = _compare(met.where("lists > 0").select("a", "b").distinct(), profile, documents, scratch)
        links = compared.where("linked").select("a", "b").union(met.where("sure").select("a", "b"))
        parts = scratch.keep(connect(links, scratch))
        # Members of a list that its head didn't join up: compare those whose distances to the head allow a link, and
        # that stand behind common heads in as many lists as two linked sets of their sizes share. A pair is sought
        # at its rarest common head, so only lists of that head and of more crowded ones count.
        lists = met.where("lists > 0").groupBy("doc_id", "a", "b").agg(F.sum("lists").alias("lists"))
        lists = lists.groupBy("a", "b").agg(F.max("lists").alias("lists"))
        crowded_first = "partition by a order by crowd desc, b rows between unbounded preceding and current row"
        behind = lists.join(lists.groupBy("b").agg(F.count("*").alias("crowd")), "b").selectExpr(
            "a", "b", f"sum(lists) over ({crowded_first}) as lists"
        )
        sized = compared.join(classes.select(F.col("class").alias("a"), "n"), "a").join(behind, ["a", "b"])
        sized = sized.join(parts.withColumnRenamed("node", "a"), "a", "left")
        sized = scratch.keep(sized.select("a", "b", "least", "most", "n", "lists", F.coalesce("component", "a").alias("part")).distinct())
        x, y = sized.alias("x"), sized.alias("y")
        possible = F.expr(
            "x.b = y.b and x.a < y.a and x.part <> y.part"
            f" and x.least - y.most <= {LINKED} and y.least - x.most <= {LINKED}"
            " and 4 * x.n >= 3 * y.n and 4 * y.n >= 3 * x.n"
            " and least(x.lists, y.lists) >= (3 * (x.n + y.n) + 6) div 7 - (3 * greatest(x.n, y.n) + 3) div 4 + 1"
        )
        open_pairs = scratch.keep(x.join(y, possible).select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct())
        more = _compare(open_pairs, profile, documents, scratch).where("linked").select("a", "b")
        parts = connect(links.union(more), scratch)
        found = members.join(parts.withColumnRenamed("node", "class"), "class", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class", "doc_id").alias("component_id")
        )
        return found.checkpoint()
