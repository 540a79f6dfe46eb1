"""Toxicity scores learned by weak supervision.

Many weak voters look at a text: lexicons of telling words and word beginnings,
and surface patterns. A generative label model estimates how often each voter
is right and which voters repeat one another, and turns the votes into the
probability that a text is toxic. A linear classifier trained on those
probabilities then scores every text, also where all voters are silent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.words import Slice, pieces, slices

#: Labelled rows that a model is fitted on at most, and the share of the sample that builds the lexicons.
MAX_LABELLED, LEXICON_SHARE = 6000, 0.5
#: Lengths in bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (5, 6, 7, 8, 9, 10)
SLOTS = 1 << 22
LEXICONS, TERMS = 24, 480
#: Surface patterns that may go with abuse; the label model finds out how far to trust each.
PATTERNS = (
    re.compile(rb"!{2,}"),
    re.compile(rb"[?!]{3,}"),
    re.compile(rb"\b[A-Z]{4,}\b"),
    re.compile(rb"(?i)\byou(?:'re| are)? (?:an? |such )"),
    re.compile(rb"(?i)\b(?:hate|kill|shut up|get lost)\b"),
)


def text_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words and word beginnings in each text of a slice, with the texts' rows. May repeat.

    Punctuation at either end of a word is left out by taking letters only from
    the first one on; beginnings make the trailing part matter little.
    """
    found, text_of = [], []
    for piece, bounds in pieces(raw, offsets):
        part = Slice(piece, bounds)
        # A word's last byte is dropped where it is an ASCII sign such as a comma.
        last = piece[part.stops - 1] if len(part.stops) else piece[:0]
        sign = (last < 0x80) & ~((last | 0x20) - ord("a") < 26)
        stops = np.where(sign, part.stops - 1, part.stops)
        found.append((part.hash(part.starts, stops) % np.uint64(SLOTS)).astype(np.int32))
        text_of.append(part.text_of)
        for length in BEGINNINGS:
            long_enough = stops - part.starts > length
            starts = part.starts[long_enough]
            slots = (part.hash(starts, starts + length) + np.uint64(length)) % np.uint64(SLOTS)
            found.append(slots.astype(np.int32))
            text_of.append(part.text_of[long_enough])
    return np.concatenate(found), np.concatenate(text_of)


class Examples(NamedTuple):
    """Distinct (text, slot) pairs of a sample, its pattern votes and its labels."""

    texts: np.ndarray
    slots: np.ndarray
    patterns: np.ndarray
    labels: np.ndarray


def _examples(texts: pa.Array, labels: np.ndarray) -> Examples:
    rows, slots = [], []
    patterns = np.zeros((len(texts), len(PATTERNS)), dtype=bool)
    for at, _, raw, offsets in slices(texts):
        slot, text_of = text_features(raw, offsets)
        pairs = np.unique((text_of + at) * SLOTS + slot)
        rows.append(pairs // SLOTS)
        slots.append((pairs % SLOTS).astype(np.int32))
        content = raw.tobytes()
        for i in range(len(offsets) - 1):
            text = content[offsets[i] : offsets[i + 1]]
            patterns[at + i] = [bool(p.search(text)) for p in PATTERNS]
    none = [np.zeros(0, np.int64)]
    return Examples(np.concatenate(rows or none), np.concatenate(slots or none), patterns, labels)


def build_lexicons(examples: Examples, used: np.ndarray) -> list[np.ndarray]:
    """Sets of slots that are far commoner in toxic than in other texts among the rows in use."""
    toxic = examples.labels[examples.texts] == 1
    inside = used[examples.texts]
    with_term = np.bincount(examples.slots[inside & toxic], minlength=SLOTS)
    without = np.bincount(examples.slots[inside & ~toxic], minlength=SLOTS)
    n_toxic, n_other = max(1, (used & (examples.labels == 1)).sum()), max(1, (used & (examples.labels == 0)).sum())
    lift = (with_term / n_toxic) / ((without + 0.5) / n_other)
    telling = np.flatnonzero((with_term >= 3) & (lift >= 10))
    telling = telling[np.argsort(-with_term[telling], kind="stable")][:TERMS]
    return [telling[i::LEXICONS] for i in range(min(LEXICONS, len(telling)))]


def cast_votes(examples: Examples, lexicons: list[np.ndarray]) -> np.ndarray:
    """One row per text, one column per voter: whether it speaks up."""
    votes = np.zeros((len(examples.labels), len(lexicons)), dtype=bool)
    voter_of = np.full(SLOTS, -1, dtype=np.int16)
    for i, terms in enumerate(lexicons):
        voter_of[terms] = i
    voter = voter_of[examples.slots]
    votes[examples.texts[voter >= 0], voter[voter >= 0]] = True
    return np.hstack([votes, examples.patterns])


class LabelModel:
    """Two-class generative model of binary votes with pairwise dependence between voters.

    Expectation maximisation estimates for each voter how often it speaks up on
    toxic and on other texts. Voters that agree beyond what the class explains
    share one weight: each counts by the inverse of its summed correlations.
    Known labels enter as one more voter that errs at a fixed rate.
    """

    def __init__(self, annotator_error: float = 0.05, rounds: int = 25) -> None:
        self.annotator_error, self.rounds = annotator_error, rounds

    def fit(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The probability of each text being toxic, given all votes."""
        x = votes.astype(np.float64)
        known = np.log((1 - self.annotator_error) / self.annotator_error) * np.where(labels == 1, 1.0, -1.0)
        posterior = np.where(labels == 1, 1 - self.annotator_error, self.annotator_error)
        for _ in range(self.rounds):
            prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
            on = (posterior @ x + 0.5) / (posterior.sum() + 1)
            off = ((1 - posterior) @ x + 0.5) / ((1 - posterior).sum() + 1)
            rest = x - np.outer(posterior, on) - np.outer(1 - posterior, off)
            spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
            self.correlations = (rest.T @ rest) / len(x) / np.outer(spread, spread)
            self.weights = 1 / np.maximum(1, np.abs(self.correlations).sum(axis=0))
            self.accuracies = on, off
            speaks, silent = np.log(on / off), np.log((1 - on) / (1 - off))
            evidence = np.log(prior / (1 - prior)) + known + (x * speaks + (1 - x) * silent) @ self.weights
            posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        return posterior


class Classifier(NamedTuple):
    """Weights of the slots that matter; a text's score is the logistic function of their sum."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def train_classifier(examples: Examples, posterior: np.ndarray, features: int = 4000, steps: int = 200) -> Classifier:
    """Logistic regression on the presence of the most telling slots, fitted to label probabilities."""
    toxic = np.bincount(examples.slots, posterior[examples.texts], SLOTS)
    count = np.bincount(examples.slots, minlength=SLOTS)
    share = posterior.mean()
    surprise = (toxic - share * count) / np.sqrt(np.maximum(share * (1 - share) * count, 1e-9))
    chosen = np.flatnonzero((count >= 3) & (np.abs(surprise) >= 3))
    chosen = np.sort(chosen[np.argsort(-np.abs(surprise[chosen]), kind="stable")][:features])
    column_of = np.full(SLOTS, -1, dtype=np.int32)
    column_of[chosen] = np.arange(len(chosen))
    column = column_of[examples.slots]
    rows, columns = examples.texts[column >= 0], column[column >= 0]
    n = max(1, len(posterior))
    weights, bias = np.zeros(len(chosen)), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    moved, bias_moved = weights.copy(), bias
    penalty, rate = 1e-4, 4.0 / max(1.0, float(np.bincount(rows, minlength=1).mean() if len(rows) else 1))
    for step in range(steps):  # accelerated gradient descent
        z = bias_moved + np.bincount(rows, moved[columns], n)
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - posterior
        new = moved - rate * (np.bincount(columns, error[rows], len(chosen)) / n + penalty * moved)
        new_bias = bias_moved - rate * error.mean()
        push = step / (step + 3)
        moved, bias_moved = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, float(new_bias)
    z = bias + np.bincount(rows, weights[columns], n)
    return Classifier(chosen.astype(np.int32), weights.astype(np.float32), bias - _best_cut(z, posterior))


def _best_cut(z: np.ndarray, posterior: np.ndarray) -> float:
    """The sum that best parts likely toxic from other texts, each class counting the same.

    Toxic texts are rare, so an unmoved bias would pass over those with few telling words.
    """
    order = np.argsort(-z, kind="stable")
    toxic = posterior[order]
    gain = np.cumsum(toxic) / max(toxic.sum(), 1e-9) - np.cumsum(1 - toxic) / max((1 - toxic).sum(), 1e-9)
    best = int(np.argmax(gain))
    return float(z[order[best : best + 2]].mean())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Classifier:
    """Learn a classifier from at most `max_labelled` labelled documents that are not held out.

    The sample is drawn by a hash of the id. Rows with a null label or text are left out.
    Without any labelled row the classifier gives every text the score 0.5.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id")
    sample = known.agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The sample's size is bounded by the limit above, whatever the tables hold.
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = rows.select("text", "toxic", F.xxhash64("doc_id").alias("order")).toArrow().sort_by("order")
    truth = np.asarray(table["toxic"].to_numpy(), dtype=np.int64)
    if not len(truth):
        return Classifier(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)
    examples = _examples(table["text"].combine_chunks(), truth)
    lexicons = build_lexicons(examples, np.arange(len(truth)) < LEXICON_SHARE * len(truth))
    posterior = LabelModel().fit(cast_votes(examples, lexicons), truth)
    return train_classifier(examples, posterior)


def score_documents(documents: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and the toxicity score (0 to 1) of each whole text; a null text scores like an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of = np.zeros(SLOTS, dtype=np.float32)
        weight_of[model.slots] = model.weights
        for batch in batches:
            z = np.full(batch.num_rows, model.bias)
            for at, end, raw, offsets in slices(batch.column(1)):
                slots, text_of = text_features(raw, offsets)
                telling = weight_of[slots] != 0
                pairs = np.unique(text_of[telling] * SLOTS + slots[telling])
                z[at:end] += np.bincount(pairs // SLOTS, weight_of[pairs % SLOTS], end - at)
            scores = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
