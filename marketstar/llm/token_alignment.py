"""Which tokens of two tokenizers cover the same text.

Each token's start finds the other side's covering token by an as-of join keyed
by document. Both directions together give all overlaps; where two tokens also
end together, they are linked, and the tokens up to there form a group.

Texts are encoded with a space before them, which is how the second kind of
vocabulary marks the begin of a word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketstar.llm.chunks import cut_chunks
from marketstar.llm.scratch import Scratch
from marketstar.llm.words import slices

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text encoded together, bytes aligned together, and distinct chunks encoded at once.
BATCH_BYTES, RUN_BYTES, TOGETHER = 4 << 20, 1 << 20, 10_000
#: Bytes of distinct chunks whose tokens a task remembers.
REMEMBERED_BYTES = 4 << 20
_SPACE = "▁"


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves; the others follow from code point 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level vocabulary file; special strings in a text are plain text."""

    joined: frozenset[str] = frozenset()

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_str(content.decode())
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte = byte_characters()
        self.bytes_of = [b""] * self._tokenizer.get_vocab_size()
        for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items():
            if all(c in byte for c in token):
                self.bytes_of[i] = bytes([byte[c] for c in token])

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]


class PieceTokens:
    """A vocabulary of pieces that mark spaces, with single bytes for characters it lacks."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes_of = [
            bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.joined = frozenset(p[i : i + 2] for p in pieces for i in range(len(p) - 1))
        # The model puts a space before each text. A line break, which no piece joins to anything, keeps it apart.
        self._before = len(model.encode("\n"))

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return [x[self._before :] for x in self._model.encode(["\n" + c for c in chunks], num_threads=1)]


class Encoded(NamedTuple):
    """Token ids of distinct chunks, where each chunk's begin, and whether their bytes are the chunk's."""

    ids: np.ndarray
    bounds: np.ndarray
    exact: np.ndarray

    def with_more(self, other: Encoded) -> Encoded:
        """These chunks, then those of the other."""
        bounds = np.r_[self.bounds, self.bounds[-1] + other.bounds[1:]]
        return Encoded(np.r_[self.ids, other.ids], bounds, np.r_[self.exact, other.exact])

    def of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a sequence of chunks, and how many each has."""
        sizes = self.bounds[chunks + 1] - self.bounds[chunks]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.bounds[chunks] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


NOTHING = Encoded(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, bool))


def _encode(side: ByteTokens | PieceTokens, chunks: list[str]) -> Encoded:
    ids, sizes, exact = [NOTHING.ids], [], []
    for at in range(0, len(chunks), TOGETHER):
        some = chunks[at : at + TOGETHER]
        encoded = side.encode(some)
        ids.append(np.fromiter(chain.from_iterable(encoded), dtype=np.int64))
        sizes += [len(x) for x in encoded]
        exact += [
            b"".join([side.bytes_of[i] for i in x]) == c.encode() for x, c in zip(encoded, some, strict=True)
        ]
    return Encoded(np.concatenate(ids), np.r_[0, np.cumsum(sizes, dtype=np.int64)], np.array(exact, dtype=bool))


def overlapping(starts_a, documents_a, starts_b, documents_b) -> pd.DataFrame:
    """Pairs (a, b) of tokens, by position, that share text; tokens are given by start, in order."""
    a = pd.DataFrame({"document": documents_a, "start": starts_a, "a": np.arange(len(starts_a))})
    b = pd.DataFrame({"document": documents_b, "start": starts_b, "b": np.arange(len(starts_b))})
    covering_b = pd.merge_asof(a, b, on="start", by="document")
    covering_a = pd.merge_asof(b, a, on="start", by="document")
    # Tokens that start together find each other in both directions.
    again = starts_a[covering_a["a"]] == covering_a["start"]
    return pd.concat([covering_b[["a", "b"]], covering_a.loc[~again, ["a", "b"]]])


class Aligner:
    """Aligns the tokens of a batch of texts, in runs of about the same number of bytes."""

    def __init__(self, a: ByteTokens, b: PieceTokens) -> None:
        self.a, self.b = a, b
        self._size_a, self._size_b = (np.array([len(x) for x in side.bytes_of]) for side in (a, b))
        ids = range(max(len(self._size_a), len(self._size_b)))
        self._written = pa.array([f"{i}{mark}" for i in ids for mark in ",|;"], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._known_bytes, self._encoded = 0, (NOTHING, NOTHING)

    def _learn(self, chunks: list[str]) -> np.ndarray:
        """Encode the chunks not met before; the place of each one among all that are known."""
        if self._known_bytes > REMEMBERED_BYTES:
            self._forget()
        new = [c for c in chunks if c not in self._known]
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        self._known_bytes += sum(map(len, new))
        sides = zip(self._encoded, (self.a, self.b), strict=True)
        self._encoded = tuple(known.with_more(_encode(side, new)) for known, side in sides)
        return np.fromiter((self._known[c] for c in chunks), dtype=np.int64, count=len(chunks))

    def align(self, raw: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """n_a, n_b, n_groups, groups and links of each text."""
        n = len(offsets) - 1
        chunks, text_of = cut_chunks(raw, offsets, joined=self.b.joined)
        coded = chunks.dictionary_encode()
        counts = np.zeros((4, n), dtype=np.int64)  # tokens of a, tokens of b, groups, characters of the written groups
        written, links = [], [np.zeros((0, 4), dtype=np.int64)]
        if len(chunks):
            which = self._learn(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
            a, b = self._encoded
            lost = np.unique(text_of[~(a.exact & b.exact)[which]])
            kept = ~np.isin(text_of, lost)
            ends = np.cumsum(pc.binary_length(chunks).to_numpy()[kept])
            which, text_of = which[kept], text_of[kept]
            runs = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, RUN_BYTES)))
            for start, end in zip(runs, [*runs[1:], len(which)], strict=True):
                self._align_run(a, b, which[start:end], text_of[start:end], counts, written, links)
        groups = pa.LargeStringArray.from_buffers(
            n, pa.py_buffer(np.r_[0, np.cumsum(counts[3])]), pa.py_buffer(b"".join(written))
        )
        linked = np.concatenate(links)
        pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in linked[:, 1:].T], ["a", "b", "n"])
        firsts = np.searchsorted(linked[:, 0], np.arange(n + 1)).astype(np.int32)
        return [*map(pa.array, counts[:3]), groups, pa.ListArray.from_arrays(pa.array(firsts), pairs)]

    def _align_run(self, a, b, which, text_of, counts, written, links) -> None:
        n = counts.shape[1]
        (ids_a, per_a), (ids_b, per_b) = a.of(which), b.of(which)
        text_a, text_b = np.repeat(text_of, per_a), np.repeat(text_of, per_b)
        ends_a, ends_b = np.cumsum(self._size_a[ids_a]), np.cumsum(self._size_b[ids_b])
        shared = overlapping(ends_a - self._size_a[ids_a], text_a, ends_b - self._size_b[ids_b], text_b)
        last_a, last_b = shared["a"].to_numpy(), shared["b"].to_numpy()
        together = ends_a[last_a] == ends_b[last_b]
        last_a, last_b = np.sort(last_a[together]), np.sort(last_b[together])
        # Write each group as its tokens of a, then those of b; a token's mark tells what follows.
        at_a, at_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        group_a, group_b = np.searchsorted(last_a, at_a), np.searchsorted(last_b, at_b)
        tokens = np.zeros(len(ids_a) + len(ids_b), dtype=np.int64)
        tokens[at_a + np.r_[0, last_b + 1][group_a]] = 3 * ids_a + (last_a[group_a] == at_a)
        tokens[at_b + last_a[group_b] + 1] = 3 * ids_b + 2 * (last_b[group_b] == at_b)
        marked = self._written.take(pa.array(tokens))
        bounds = np.frombuffer(marked.buffers()[1], dtype=np.int64)[: len(marked) + 1]
        written.append(marked.buffers()[2][: bounds[-1]].to_pybytes())
        here_a, here_b = np.bincount(text_a, minlength=n), np.bincount(text_b, minlength=n)
        counts[:3] += here_a, here_b, np.bincount(text_a[last_a], minlength=n)
        counts[3] += np.diff(bounds[np.r_[0, np.cumsum(here_a + here_b)]])
        a_ids, b_ids = len(self._size_a), len(self._size_b)
        keys, times = np.unique((text_a[last_a] * a_ids + ids_a[last_a]) * b_ids + ids_b[last_b], return_counts=True)
        links.append(np.stack([keys // b_ids // a_ids, keys // b_ids % a_ids, keys % b_ids, times], axis=1))


def align_tokens(
    documents: DataFrame, byte_vocabulary: str | os.PathLike | None = None, piece_vocabulary: str | os.PathLike | None = None
) -> DataFrame:
    """Tokens of each document's whole text by a byte-level vocabulary (a) and one of pieces (b), aligned.

    Returns doc_id; n_a and n_b, the tokens of each; n_groups; ``groups``, the
    token ids of each smallest stretch that ends with a token of both, written
    as ``a1,a2|b1;a3|b2,b3``; and ``links``, the pairs of ids (a, b) that end
    together with their number n, where a long text may name a pair more than once.

    A null or empty text has no tokens, nor has one that a vocabulary can't
    give back byte by byte, such as one with the character that marks spaces.
    Repeated rows are aligned one by one; other columns are dropped. The
    vocabulary files are by default those in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_content = Path(byte_vocabulary or Path(folder, BYTE_VOCABULARY)).read_bytes()
    piece_content = Path(piece_vocabulary or Path(folder, PIECE_VOCABULARY)).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        aligner = Aligner(ByteTokens(byte_content), PieceTokens(piece_content))
        for batch in batches:
            for first, end, raw, offsets in slices(batch.column(1), BATCH_BYTES):
                columns = [batch.column(0).slice(first, end - first).cast(pa.int64()), *aligner.align(raw, offsets)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    aligned = documents.select("doc_id", text.alias("text")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"
    )
    return aligned.withColumn("groups", F.rtrim("groups", F.lit(";")))


def score_links(aligned: DataFrame, scratch: Scratch) -> DataFrame:
    """How usual the links of each row are over all rows.

    ``aligned`` is a stored table of ``links`` and any columns that can be
    grouped by. Replaces ``links`` by n_links; n_best, the links whose pair is
    the most frequent one of its b; and count_sum, the sum over links of their
    pair's frequency. Rows that are equal in all other columns stay apart.

    The table of pairs is broadcast: of two tokens that end together one is the
    end of the other, so there are at most as many pairs as the vocabularies
    have token endings, however large the corpus is.
    """
    rows = aligned.drop("links").columns
    each = scratch.keep(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = each.select("row", *rows, F.inline_outer("links"))
    pairs = links.where("n > 0").groupBy("a", "b").agg(F.sum("n").alias("times"))
    pairs = scratch.keep(pairs)
    most = pairs.groupBy("b").agg(F.max("times").alias("most"))
    usual = pairs.join(most, "b").select("a", "b", "times", (F.col("times") == F.col("most")).alias("best"))
    n = F.col("n").cast("long")
    return (
        links.join(F.broadcast(usual), ["a", "b"], "left")
        .groupBy("row", *rows)
        .agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("n_links"),
            F.coalesce(F.sum(F.when(F.col("best"), n)), F.lit(0)).alias("n_best"),
            F.coalesce(F.sum(n * F.col("times")), F.lit(0)).alias("count_sum"),
        )
        .drop("row")
    )
