"""Remove passages that already stand earlier in the corpus, byte by byte.

Any string of 100 bytes that occurs twice is found, wherever it starts. Sorting
every suffix of a large corpus would need many times its size, so each run of
neighbouring 100-byte strings meets others under an anchor: the piece within
them with the lowest hash, which equal strings share. Runs alone under their
anchor have no copy, and equal runs are told by a digest. Where different runs
meet, their strings are ordered by a deep-shallow suffix sort, whose ties are the copies.
A common phrase can be the anchor of very many different runs. Their strings are dealt
anew by a hash of the whole string, so that no task has to hold all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import Scratch
from marketstar.llm.suffix_sort import sort_suffixes
from marketstar.llm.words import mix, polynomial_powers, slices

#: Length of the strings that may occur only once, and of the anchors within them, in bytes.
LENGTH, ANCHOR = 100, 40
#: Strings sorted at once, but for what the last anchor has beyond it.
SORTED_AT_ONCE = 200_000
#: An anchor with more different runs than this has its strings dealt by their own hashes.
RUNS_TOGETHER = SORTED_AT_ONCE // (LENGTH - ANCHOR + 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the lowest of the next `width` values stands; the first of equals."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best


def _prefix_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial in the bytes, and the factors that make differences of sums independent of their place."""
    powers, inverse = polynomial_powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(mix(raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    return sums, inverse


def _runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: text, first start within it, number of strings, anchor, digest."""
    n = len(raw)
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, inverse = _prefix_sums(raw)
    pieces = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
    anchor = _lowest(pieces, LENGTH - ANCHOR + 1)
    starts = np.arange(len(anchor))
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LENGTH <= offsets[text_of + 1]
    starts, text_of, anchor = starts[inside], text_of[inside], anchor[inside]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin, text_of = starts[first], text_of[first]
    digest = mix((sums[begin + count + LENGTH - 1] - sums[begin]) * inverse[begin] + count.astype(np.uint64))
    return text_of, begin - offsets[text_of], count, pieces[anchor[first]].view(np.int64), digest.view(np.int64)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, _, raw, offsets in slices(batch.column(1)):
            text_of, begin, count, anchor, digest = _runs(raw, offsets)
            ids = batch.column(0).take(pa.array(at + text_of)).cast(pa.int64())
            # Start and number of strings share a column, as these rows are the bulk of what is shuffled.
            columns = [ids, pa.array(begin << 8 | count), pa.array(anchor), pa.array(digest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "anchor", "digest"])


#: Places are pairs of doc_id and start; the content is one run or, with several places, a string for each.
#: Without content, the places are those of copies.
_CUT = pa.schema([("part", pa.int64()), ("places", pa.binary()), ("content", pa.binary())])


def _cut_runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the given runs of each text, by anchor; runs of crowded anchors as strings, dealt to `parts` parts."""
    crowded: list[tuple[int, int, bytes]] = []
    n_strings = 0
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for run in runs:
                begin, count = run["run"] >> 8, run["run"] & 255
                content = text[begin : begin + count + LENGTH - 1]
                if run["crowded"]:
                    crowded.append((doc_id, begin, content))
                    n_strings += count
                else:
                    rows.append((run["anchor"], np.array([doc_id, begin]).tobytes(), content))
            if n_strings >= SORTED_AT_ONCE:
                yield _deal_strings(crowded, parts)
                crowded, n_strings = [], 0
        yield _cut_batch(rows)
    if crowded:
        yield _deal_strings(crowded, parts)


def _cut_batch(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CUT, strict=True)], schema=_CUT)


def _deal_strings(runs: list[tuple[int, int, bytes]], parts: int) -> pa.RecordBatch:
    """The different strings of some runs, dealt by hash, and the places of those that also stand earlier among them.

    As only the first of equal strings goes on, a string that most texts share doesn't fill its part.
    """
    ids, begins, contents = zip(*runs, strict=True)
    data = b"".join(contents)
    doc, start, at, later = _order(np.array(ids), np.array(begins), np.array([len(c) for c in contents]), data)
    places = np.stack((doc, start), axis=1)
    raw = np.frombuffer(data, dtype=np.uint8)
    sums, inverse = _prefix_sums(raw)
    first = np.flatnonzero(~later)
    part = (mix((sums[at[first] + LENGTH] - sums[at[first]]) * inverse[at[first]]) % np.uint64(parts)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    first, part = first[by_part], part[by_part]
    rows = [(int(doc[0]), places[later].tobytes(), b"")] if later.any() else []
    cuts = np.flatnonzero(np.diff(part)) + 1
    for number, members in zip(part[np.append(0, cuts)].tolist(), np.split(first, cuts), strict=True):
        strings = raw[at[members][:, None] + np.arange(LENGTH)]
        rows.append((number, places[members].tobytes(), strings.tobytes()))
    return _cut_batch(rows)


def _order(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, data: bytes) -> tuple[np.ndarray, ...]:
    """The strings of the given runs, sorted: doc_id, start, place in the data, and whether it also stands earlier."""
    counts, offset = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    order, equal = sort_suffixes(data, offset[row] + place, LENGTH)
    group = np.cumsum(~equal)
    doc, start, at = ids[row][order], (begins[row] + place)[order], (offset[row] + place)[order]
    earliest = np.lexsort((start, doc, group))
    doc, start, at, group = doc[earliest], start[earliest], at[earliest], group[earliest]
    head = np.ones(len(group), dtype=bool)
    head[1:] = group[1:] != group[:-1]
    first = np.maximum.accumulate(np.where(head, np.arange(len(group)), 0))
    return doc, start, at, (doc != doc[first]) | (start != start[first])


def _joined(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Strings at the given places as spans; those that touch become one."""
    by_place = np.lexsort((start, doc))
    doc, start = doc[by_place], start[by_place]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(start[first]), pa.array(start[last] + LENGTH)], ["doc_id", "start", "end"]
    )


def _sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the strings of runs that come ordered by part; whole parts at a time."""

    def done(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        contents = table["content"].to_pylist()
        places = np.frombuffer(b"".join(table["places"].to_pylist()), dtype=np.int64).reshape(-1, 2)
        n_places = pc.binary_length(table["places"]).to_numpy() // 16
        sizes = np.repeat(pc.binary_length(table["content"]).to_numpy() // n_places, n_places).astype(np.int64)
        doc, start, _, later = _order(places[:, 0], places[:, 1], sizes, b"".join(contents))
        return _joined(doc[later], start[later])

    held: list[pa.RecordBatch] = []
    n_held = 0
    for batch in batches:
        copies = pc.equal(pc.binary_length(batch.column(2)), 0)
        for places in batch.column(1).filter(copies).to_pylist():
            yield _joined(*np.frombuffer(places, dtype=np.int64).reshape(-1, 2).T)
        batch = batch.filter(pc.invert(copies))
        if not batch.num_rows:
            continue
        parts = batch.column(0).to_numpy()
        n_strings = pc.binary_length(batch.column(2)).to_numpy().astype(np.int64)
        n_strings -= pc.binary_length(batch.column(1)).to_numpy() // 16 * (LENGTH - 1)
        until = np.append(0, np.cumsum(n_strings))
        if held and n_held >= SORTED_AT_ONCE and held[-1].column(0)[-1].as_py() != parts[0]:
            yield done(held)
            held, n_held = [], 0
        at = 0
        for cut in (np.flatnonzero(np.diff(parts)) + 1).tolist():
            if n_held + until[cut] - until[at] >= SORTED_AT_ONCE:
                yield done([*held, batch[at:cut]])
                held, n_held, at = [], 0, cut
        held.append(batch[at:])
        n_held += until[-1] - until[at]
    if held:
        yield done(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text, parts, at, n = text or b"", [], 0, 0
            end = -1
            for mark in sorted((m["start"], m["end"]) for m in marks or ()):
                if mark[0] > end:
                    n += 1
                    if end >= 0:
                        at = end
                    parts.append(text[at : mark[0]])
                end = max(end, mark[1])
            parts.append(text[max(end, 0) :])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"],
        )


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Each document without the bytes covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. Returns doc_id, ``kept`` (the remaining bytes of the UTF-8 text),
    ``n_removed`` and ``n_spans`` (maximal removed runs). Strings are judged on
    the texts as given. Null texts are empty and texts under 100 bytes stay
    whole. Rows that share a doc_id aren't copies of each other where the same
    string starts at the same place. Other columns are dropped.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    with Scratch(spark) as scratch:
        runs = texts.mapInArrow(_find_runs, "doc_id long, run long, anchor long, digest long")
        met = runs.selectExpr(
            "*",
            "min(digest) over (partition by anchor) <> max(digest) over (partition by anchor) as mixed",
            "min(struct(doc_id, run)) over (partition by anchor, digest) as head",
        )
        met = met.selectExpr("doc_id", "run", "anchor", "mixed", "doc_id <> head.doc_id or run <> head.run as copy")
        met = scratch.keep(met.where("copy or mixed"))
        scratch.release()
        # Of equal runs the first stands for all, in case other runs share a part of it.
        unsure = met.where("mixed and not copy").select("doc_id", "run", "anchor")
        crowded = unsure.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > RUNS_TOGETHER)
        crowded = scratch.keep(crowded)
        n_crowded = crowded.agg(F.sum("n")).first()[0] or 0
        parts = 1 + n_crowded * (LENGTH - ANCHOR + 1) * 2 // SORTED_AT_ONCE
        if n_crowded:
            unsure = unsure.join(crowded, "anchor", "left").withColumn("crowded", F.col("n").isNotNull())
        else:
            unsure = unsure.withColumn("crowded", F.lit(False))
        unsure = unsure.groupBy("doc_id").agg(F.collect_set(F.struct("run", "anchor", "crowded")).alias("runs"))
        contents = texts.join(scratch.keep(unsure), "doc_id").mapInArrow(
            lambda batches: _cut_runs(batches, parts), "part long, places binary, content binary"
        )
        sorted_runs = contents.repartition("part").sortWithinPartitions("part")
        sorted_runs = sorted_runs.mapInArrow(_sort_runs, "doc_id long, start long, end long")
        copies = met.where("copy").selectExpr(
            "doc_id", "shiftright(run, 8) as start", f"shiftright(run, 8) + (run & 255) + {LENGTH - 1} as end"
        )
        marks = copies.union(sorted_runs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("marks"))
        # Only the spans are stored, as they are far smaller than the texts that remain.
        marks = marks.checkpoint()
        scratch.release()
    found = texts.join(marks, "doc_id", "left").select("doc_id", "text", "marks")
    return found.mapInArrow(_remove, "doc_id long, kept binary, n_removed long, n_spans long")
