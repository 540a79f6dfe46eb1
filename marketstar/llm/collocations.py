"""Phrases whose words stand together more often than their parts would by chance.

Counting goes phrase length by phrase length. The most frequent units (words,
then phrases) get ids by rank, and the pairs of such ids are split into square
tiles: a well-filled tile is counted by direct address, the rest as sorted
coordinates. Frequent pairs are ranked anew and become the left units of the
next length. Only pairs that can still be frequent enough leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.scratch import Scratch
from marketstar.llm.words import SLICE_BYTES, Slice, mix, slices

NO_LANGUAGE = "und"
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Units with a rank, and units along each side of a tile (both powers of two).
RANKED, TILE = 1 << 15, 1 << 10
#: Pairs gathered before they are counted, and the part of a tile that must be filled to count it by direct address.
GATHERED, FILLED = 1 << 21, 1 / 8
#: Bits of the table that tells units too rare to matter.
FILTER_BITS = 1 << 26
#: Parts of a language that are ranked before the language is.
RANKING_PARTS = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Stretch(NamedTuple):
    """Words in order: their units, and the piece of text that each stands in.

    ``starts`` and ``stops`` are the places of the words in ``raw``, and
    ``text_of`` their texts, without those repeated from the stretch before.
    """

    units: np.ndarray
    pieces: np.ndarray
    raw: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_of: np.ndarray


def _bytes_in(some: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(some)] = True
    return table


def _cut(raw: np.ndarray, is_separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of one long text, cut before a separator."""
    start = 0
    while start < len(raw):
        end = start + SLICE_BYTES
        while end < len(raw):
            found = np.flatnonzero(is_separator[raw[end : end + SLICE_BYTES]])
            if len(found):
                end += int(found[0])
                break
            end += SLICE_BYTES
        yield start, min(end, len(raw))
        start = end


def stretches(batch: pa.RecordBatch, longest: int) -> Iterator[Stretch]:
    """The words of a batch of (language key, text), repeating the last ``longest - 1`` before each next stretch.

    So each phrase of that length stands in exactly one of them.
    """
    is_break, is_separator = _bytes_in(BREAKS), _bytes_in(BREAKS + BLANKS)
    spaced = np.where(is_separator, np.uint8(0x20), np.arange(256, dtype=np.uint8))
    keys = batch.column(0).to_numpy().view(np.uint64)
    units, pieces, piece = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for first, end, whole, offsets in slices(batch.column(1), SLICE_BYTES):
        cuts = _cut(whole, is_separator) if end == first + 1 else [(0, len(whole))]
        for start, stop in cuts:
            raw = whole[start:stop]
            found = Slice(spaced[raw], offsets if end > first + 1 else np.array([0, len(raw)]))
            new = mix(found.hash(found.starts, found.stops) ^ keys[first + found.text_of])
            breaks = np.cumsum(is_break[raw])
            in_piece = piece + breaks[found.starts] + found.text_of if len(new) else np.zeros(0, np.int64)
            repeated = min(len(units), longest - 1)
            units = np.concatenate([units[len(units) - repeated :], new])
            pieces = np.concatenate([pieces[len(pieces) - repeated :], in_piece])
            yield Stretch(units, pieces, raw, found.starts, found.stops, first + found.text_of)
            piece += int(breaks[-1]) if len(breaks) else 0
        piece += end - first


def _longer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The unit of a phrase from those of its words but the last, and of the last."""
    return mix(left * _ODD + right)


class Rare:
    """Tells units that are surely rare; a few rare ones pass."""

    def __init__(self, frequent: DataFrame) -> None:
        place = F.col("unit").bitwiseAND(F.lit(FILTER_BITS - 1))
        bit = F.expr("shiftleft(1L, cast(unit & 63 AS int))")
        table = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self._bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
        self._bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def passing(self, units: np.ndarray) -> np.ndarray:
        """Whether each unit may be frequent."""
        place = units & np.uint64(FILTER_BITS - 1)
        return (self._bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Ranks:
    """Ids of the most frequent units, by rank."""

    def __init__(self, counted: DataFrame) -> None:
        top = counted.orderBy(F.desc("n"), "unit").limit(RANKED).select("unit").toArrow()["unit"].to_numpy()
        self.units = top.view(np.uint64)
        self._order = np.argsort(self.units)
        self._sorted = self.units[self._order]

    def of(self, units: np.ndarray) -> np.ndarray:
        """The rank of each unit from 0, or -1."""
        if not len(self.units):
            return np.full(len(units), -1)
        at = np.minimum(np.searchsorted(self._sorted, units), len(self.units) - 1)
        return np.where(self._sorted[at] == units, self._order[at], -1)


class PairCounter:
    """Counts pairs of units, a few million at a time."""

    def __init__(self, left: Ranks, right: Ranks) -> None:
        self._left, self._right = left, right
        self._pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._pairs.append((left, right))
        self._size += len(left)
        if self._size >= GATHERED:
            yield from self.counts()

    def counts(self) -> Iterator[pa.RecordBatch]:
        """The pairs gathered so far, each with its unit and number."""
        if not self._size:
            return
        left, right = (np.concatenate(x) for x in zip(*self._pairs, strict=True))
        self._pairs, self._size = [], 0
        row, column = self._left.of(left), self._right.of(right)
        tiles = RANKED // TILE
        tile = np.where((row >= 0) & (column >= 0), row // TILE * tiles + column // TILE, tiles * tiles)
        fill = np.bincount(tile, minlength=tiles * tiles + 1)
        fill[-1] = 0
        sparse = np.ones(len(left), dtype=bool)
        for number in np.flatnonzero(fill >= FILLED * TILE * TILE):
            here = tile == number
            sparse &= ~here
            cells = np.bincount(row[here] % TILE * TILE + column[here] % TILE, minlength=TILE * TILE)
            seen = np.flatnonzero(cells)
            rows, columns = number // tiles * TILE + seen // TILE, number % tiles * TILE + seen % TILE
            yield self._batch(self._left.units[rows], self._right.units[columns], cells[seen])
        left, right = left[sparse], right[sparse]
        _, first, times = np.unique(_longer(left, right), return_index=True, return_counts=True)
        yield self._batch(left[first], right[first], times)

    @staticmethod
    def _batch(left: np.ndarray, right: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        columns = [_longer(left, right), left, right, times]
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["unit", "left", "right", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each stretch with their number, and a row without a word for the words of each language."""
    for batch in batches:
        for found in stretches(batch, 1):
            distinct, first, times = np.unique(found.units, return_index=True, return_counts=True)
            raw = found.raw.tobytes()
            places = zip(found.starts[first].tolist(), found.stops[first].tolist(), strict=True)
            words = [raw[start:stop].lower() for start, stop in places]
            keys = batch.column(0).to_numpy()[found.text_of]
            languages, one_of, totals = np.unique(keys, return_index=True, return_counts=True)
            texts = np.concatenate([found.text_of[first], found.text_of[one_of]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(2).take(pa.array(texts)),
                    pa.array(np.concatenate([distinct.view(np.int64), languages])),
                    pa.array([*words, *[None] * len(languages)], pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate([times, totals])),
                ],
                ["lang", "unit", "word", "n"],
            )


def _count_phrases(length: int, ranks: list[Ranks], rare: list[Rare]) -> Callable:
    """Counts phrases of ``length`` words, given the ranks and the filter of each shorter length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter(ranks[-1], ranks[0])
        for batch in batches:
            for found in stretches(batch, length):
                words, phrases = found.units, found.units
                frequent = rare[0].passing(phrases)
                for size in range(2, length + 1):
                    together = found.pieces[size - 1 :] == found.pieces[: len(found.pieces) - size + 1]
                    together &= frequent[:-1] & frequent[1:]
                    if size < length:
                        phrases = _longer(phrases[:-1], words[size - 1 :])
                        frequent = together & rare[size - 1].passing(phrases)
                yield from counter.add(phrases[:-1][together], words[length - 1 :][together])
        yield from counter.counts()

    return count


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left · right)), exact for counts below 10^15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def mine_collocations(
    documents: DataFrame, scratch: Scratch, least: int = 10, covered: int = 50, top: int | None = 2000
) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    Texts are lower-cased (A-Z), cut into pieces at sentence marks, commas and
    line breaks, and those into words at blanks. a is how often a phrase stands
    within a piece, n how many words the language has. A phrase is cut where
    floor(1,000,000 a² / (l · r)) is lowest, l and r being the frequencies of
    the two parts; that is its score, ties going to the first cut.

    Phrases with a below ``least`` are left out, as are pairs of words that lie
    in a phrase of three at least ``covered`` percent as frequent. Returns lang
    (``und`` if null), rank, phrase, a, l, r, n and score: the first ``top`` of
    each language by score, a and phrase, or all of them if None. Null and empty
    texts have no words; repeated rows count each time.

    Words are told apart by 64-bit hashes. The tables in ``scratch`` must last
    until the result is read.
    """
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    texts = documents.select(F.xxhash64(lang).alias("key"), "text", lang)
    counted = texts.mapInArrow(_count_words, "lang string, unit long, word string, n long")
    counted = counted.groupBy("lang", "unit", "word").agg(F.sum("n").alias("n"))
    counted = scratch.keep(counted.where((F.col("n") >= least) | F.col("word").isNull()))
    words, totals = counted.where("word IS NOT NULL"), counted.where("word IS NULL").select("lang", F.col("n").alias("total"))

    ranks, rare, phrases = [Ranks(words)], [Rare(words)], []
    for length in (2, 3):
        found = texts.select("key", "text").mapInArrow(
            _count_phrases(length, ranks, rare), "unit long, left long, right long, n long"
        )
        found = found.groupBy("unit", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        phrases.append(scratch.keep(found))
        if length == 2:
            ranks.append(Ranks(phrases[0]))
            rare.append(Rare(phrases[0]))
    pairs, triples = phrases

    def named(table: DataFrame, **columns: str) -> DataFrame:
        return table.select(*[F.col(column).alias(name) for name, column in columns.items()])

    def word(name: str) -> DataFrame:
        return named(words, **{name: "unit", f"{name}_word": "word", f"{name}_lang": "lang", f"{name}_n": "n"})

    def cut(after: int, left: str, right: str) -> Column:
        left, right = F.col(left), F.col(right)
        return F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    begin = named(pairs, begin="unit", first="left", second="right", begin_n="n")
    rest = named(pairs, rest="unit", second="left", third="right", rest_n="n")
    triples = scratch.keep(named(triples, begin="left", third="right", a="n").join(begin, "begin").join(rest, ["second", "third"]))
    within = triples.select("a", F.explode(F.array("begin", "rest")).alias("begin")).groupBy("begin").agg(F.max("a").alias("within"))
    free = F.coalesce(100 * F.col("within") < covered * F.col("begin_n"), F.lit(True))
    of_two = begin.join(within, "begin", "left").where(free).withColumn("a", F.col("begin_n"))
    of_two = of_two.join(word("first"), "first").join(word("second"), "second")
    of_three = triples.join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
    phrases = [
        (of_two, ["first_word", "second_word"], [cut(1, "first_n", "second_n")]),
        (of_three, ["first_word", "second_word", "third_word"], [cut(1, "first_n", "rest_n"), cut(2, "begin_n", "third_n")]),
    ]
    two, three = (
        table.select(F.col("first_lang").alias("lang"), F.concat_ws(" ", *parts).alias("phrase"), "a", F.array_min(F.array(*cuts)).alias("cut"))
        for table, parts, cuts in phrases
    )
    scored = two.union(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if top is not None:
        # First within parts of a language, so that no task sorts all of its phrases.
        part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
        scored = scored.withColumn("part", part)
        scored = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
        scored = scored.where(F.col("place") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
