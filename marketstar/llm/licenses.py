"""Licence scan: which licences a text names, and whether it may be used under them.

An Aho-Corasick automaton finds notice phrases among a text's words. As there is
only one identifier tag, a plain search finds it in the text itself; what follows
is a licence expression, which a shunting-yard parser turns into postfix order
and evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence, and the label of each: the names counted one by one.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notice phrases and their labels.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "reserved",
    "public domain": "public-domain",
}
#: A tag that introduces a licence expression, in lower case.
TAG = "spdx-license-identifier:"
#: Prefixes of licence identifiers and their labels; the longest that fits counts.
IDENTIFIERS = {
    "apache": "apache", "mit": "mit", "bsd": "bsd", "isc": "isc", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl",
    "mpl": "mpl", "cc-by": "cc-by", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd",
    "cc0": "public-domain", "unlicense": "public-domain", "zlib": "zlib",
}
#: Labels whose texts may be used without asking or passing on the licence.
PERMISSIVE = frozenset({"apache", "mit", "bsd", "isc", "zlib", "cc-by", "public-domain"})

_ORDER = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_EXPRESSION = re.compile(rb"[ \t]*((?:[()][ \t]*|[A-Za-z0-9.+-]+[ \t]*)+)")
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def identifier_label(identifier: str) -> str | None:
    """The label of a licence identifier such as ``Apache-2.0``; None if unknown."""
    name = identifier.lower()
    return next((IDENTIFIERS[k] for k in sorted(IDENTIFIERS, key=len, reverse=True) if name.startswith(k)), None)


def to_postfix(expression: str) -> list[str]:
    """Shunting-yard: the expression's identifiers and operators in postfix order.

    WITH binds tighter than AND, AND tighter than OR. Text after the end of a
    complete expression is ignored; ValueError if none is complete.
    """
    out: list[str] = []
    held: list[str] = []
    due = True  # an identifier or an opening parenthesis must come next
    for token in _TOKEN.findall(expression):
        kind = token.lower()
        if due:
            if token == "(":
                held.append(token)
            elif token == ")" or kind in _ORDER:
                raise ValueError(f"no licence before {token!r}")
            else:
                out.append(token)
                due = False
        elif kind in _ORDER:
            while held and held[-1] != "(" and _ORDER[held[-1]] >= _ORDER[kind]:
                out.append(held.pop())
            held.append(kind)
            due = True
        elif token == ")" and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        else:
            break
    if due or "(" in held:
        raise ValueError("incomplete licence expression")
    return out + held[::-1]


def evaluate(postfix: list[str], allowed: frozenset[str] = PERMISSIVE) -> bool:
    """Whether the expression can be met with allowed licences only.

    An exception (WITH) leaves the licence before it as it is.
    """
    stack: list[bool] = []
    for token in postfix:
        if token in _ORDER:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            stack.append(identifier_label(token) in allowed)
    return stack[0]


def _licences(postfix: list[str]) -> list[str]:
    """Identifiers of licences in any order; what follows WITH names an exception."""
    stack: list[list[str]] = []
    for token in postfix:
        if token in _ORDER:
            right, left = stack.pop(), stack.pop()
            if token != "with":
                left, right = sorted((left, right), key=len, reverse=True)
                left += right
            stack.append(left)
        else:
            stack.append([token])
    return stack[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **NAMES}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


class Scan:
    """What one text says about its licence."""

    def __init__(self, text: bytes, allowed: frozenset[str] = PERMISSIVE) -> None:
        words = text.translate(_TO_WORDS).split()
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        self.n_words = len(words)
        self.places: list[int] = []
        self.names: set[str] = set()
        self.labels: set[str] = set()
        self.score = 0.0
        at = seen = 0
        for end, (phrase, label) in _automaton().iter(line):
            self.labels.add(label)
            self.score = max(self.score, 0.5 if label == "reserved" else 0.8)
            if phrase in NAMES:
                start = end - len(phrase) - 1
                # Matches come by their ends; a longer one can start before the last.
                at = at + line.count(" ", seen, start) if start >= seen else line.count(" ", 0, start)
                seen = start
                self.places.append(at)
                self.names.add(label)
        self.usable: bool | None = None
        lower = text.translate(_LOWER)
        tag = lower.find(TAG.encode())
        while tag >= 0:
            tag += len(TAG)
            found = _EXPRESSION.match(text, tag)
            self._declared(found[1].decode() if found else "", allowed)
            tag = lower.find(TAG.encode(), tag)
        if self.usable is None and self.labels:
            self.usable = self.labels <= allowed

    def _declared(self, expression: str, allowed: frozenset[str]) -> None:
        try:
            postfix = to_postfix(expression)
        except ValueError:
            return
        self.labels |= {identifier_label(x) or x.lower() for x in _licences(postfix)}
        self.score = 1.0
        self.usable = evaluate(postfix, allowed) and self.usable is not False


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, usable boolean"
)


def scan_licenses(documents: DataFrame, allowed: frozenset[str] = PERMISSIVE) -> DataFrame:
    """Licences named by each document's whole text.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    A-Z lower-cased. ``n_base`` counts the places where a phrase of ``NAMES``
    stands, ``first_word`` and ``last_word`` are the smallest and largest word
    index among them (null without any). ``labels`` adds further notices and
    the licences of tagged expressions; an expression that doesn't parse adds
    none. ``score`` is 1 for a tagged expression, 0.8 for a named licence, 0.5
    for a reservation of rights, else 0. ``usable`` tells whether the allowed
    licences suffice, null where nothing is said. A null text is empty; rows
    that repeat are scanned one by one; other columns are dropped.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for text in batch.column(1):
                raw = text.as_py()
                s = Scan(raw or b"", allowed)
                for column, value in zip(
                    columns,
                    (
                        s.n_words, len(s.places), min(s.places, default=None), max(s.places, default=None),
                        ",".join(sorted(s.names)), ",".join(sorted(s.labels)), s.score, s.usable,
                    ),
                    strict=True,
                ):
                    column.append(value)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *arrays], [x.split()[0] for x in SCHEMA.split(", ")]
            )

    return documents.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(scan, SCHEMA)
