"""Personal data in text: fixed patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole spans of tokens, not single ones, so features such as
"16 digits with a right check digit" or "follows a word like token" are
available. Dynamic programming over spans of bounded length picks boundaries
and kinds together.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans are listed; the last are found by the field alone.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
#: Longest span in tokens.
MAX_TOKENS = 16


class Span(NamedTuple):
    """A piece of text in code points, end excluded."""

    kind: str
    start: int
    end: int


_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Emails, IPv4 addresses, card and phone numbers by fixed patterns, leftmost and non-overlapping per kind.

    Takes time in proportion to the text: an address is read outwards from its @.
    """
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(Span("email", start, done))
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# --- The field -----------------------------------------------------------------------------------

_TOKEN = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)
#: Every candidate holds a digit, an @, its spelling as [at], or a long run of letters. Elsewhere no span can
#: start, so the field's answer for the whole text is that of the stretches around these clues.
_CLUE = re.compile(r"[0-9]|@|[\[(]at[\])]|[A-Za-z]{20}")
_LONG_WORD = re.compile(r"[A-Za-z]{20}")
#: Code points around a clue that may belong to its span, beyond which a stretch goes on to the next blank.
_CONTEXT, _TO_BLANK = 32, re.compile(r"\S{0,256}")
#: Longest window, and by how much windows of a longer stretch overlap.
_WINDOW, _OVERLAP = 2000, 400
_WORDS = {
    "secret": {"token", "key", "apikey", "secret", "password", "passwd", "pwd"},
    "phone": {"phone", "tel", "call", "mobile", "fax"},
    "card": {"card", "visa", "mastercard"},
    "email": {"mail", "email", "contact"},
}


def _shape(text: str) -> str:
    """Digits as 9 with their number, letters as a, signs as they are."""
    runs = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 9)}", text)
    return re.sub(r"[^\W\d_]+", "a", runs)


_CASE_CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z0-9](?=[a-z])")
_JOINTS = frozenset("-_/+=:")


@lru_cache(maxsize=50_000)
def span_features(span: str, before: str, after: str) -> tuple[str, ...]:
    """What the field sees of a span: its text as a whole, the word and sign before it and the token after it."""
    digits, letters = len(_digits(span)), sum(c.isalpha() for c in span)
    found = ["any", f"digits={min(digits, 20)}", f"letters={min(letters, 4)}", f"first={_shape(span[0])}"]
    if len(span) <= 24:
        found.append(f"shape={_shape(span)}")
    if "@" in span or "[at]" in span:
        found.append(f"address={bool(re.fullmatch(r'[^@ ]+ ?(?:@|\[at\]) ?[^@. ]+(?:[.][^@. ]+)+', span))}")
    if 13 <= digits <= 19 and not letters:
        found.append(f"check={passes_luhn(_digits(span))}")
    if span.isalnum() and digits >= 3 and letters >= 3:
        found.append(f"mixed={min(len(span) // 8, 5)}")
    if any(c.isspace() for c in span):
        found.append("blank")
    elif letters and digits + letters >= 16:
        case = "upper" if span.isupper() else "lower" if span.islower() else "mixed"
        changes = len(_CASE_CHANGE.findall(span)) * 10 // len(span)
        signs = len(span) - digits - letters
        found += [f"key={case},{min(len(span) // 8, 6)},{digits > 0}", f"changes={case},{min(changes, 5)}", f"signs={min(signs, 3)}"]
    if not letters and digits >= 7:
        found.append(f"number from 0={span[0] == '0' or span[:2] == '(0'}")
    if span[-1:] in ".,;:-([" or span[:1] in ".,;:-)]":
        found.append("loose sign")
    word = next(iter(re.findall(r"[^\W\d_]+", before)[-1:]), "").lower()
    found += [f"after {kind} word" for kind, words in _WORDS.items() if word in words]
    if before[-1:].isalnum() or before[-1:] in {"@", "+"} or after[:1].isalnum() or after[:1] == "@":
        found.append("cut")
    elif after[:1] == "." and after[1:].isalnum():
        found.append("cut")
    if (after[:1] in _JOINTS and after[1:].isalnum()) or (before[-1:] in _JOINTS and before[-2:-1].isalnum()):
        found.append("joined")
    return tuple(found)


class Window:
    """A stretch of tokens with the spans that may be personal data."""

    def __init__(self, text: str) -> None:
        self.tokens = [m.span() for m in _TOKEN.finditer(text)]
        n = len(self.tokens)
        clue, at_sign, word, blank = ([0] * (n + 1) for _ in range(4))
        for i, (a, b) in enumerate(self.tokens):
            token = text[a:b]
            is_at = token == "@" or (token == "at" and text[a - 1 : a] in ("[", "(") and text[b : b + 1] in ("]", ")"))
            has_digit = any("0" <= c <= "9" for c in token)
            clue[i + 1] = clue[i] + (is_at or has_digit or bool(_LONG_WORD.search(token)))
            at_sign[i + 1] = at_sign[i] + is_at
            word[i + 1] = word[i] + any(c.isalpha() for c in token)
            blank[i + 1] = blank[i] + token[0].isspace()
        #: By end token: (start token, features)
        self.spans: list[list[tuple[int, tuple[str, ...]]]] = [[] for _ in range(n + 1)]
        for i in range(n):
            a = self.tokens[i][0]
            last = min(n, i + MAX_TOKENS)
            if clue[last] == clue[i] or not (text[a].isalnum() or text[a] in "+("):
                continue
            for j in range(i + 1, last + 1):
                # Only addresses spelled with an at sign have letters and blanks.
                if word[j] > word[i] and blank[j] > blank[i] and at_sign[j] == at_sign[i]:
                    if at_sign[last] == at_sign[i]:
                        break
                    continue
                b = self.tokens[j - 1][1]
                if clue[j] > clue[i] and text[b - 1].isalnum():
                    self.spans[j].append((i, span_features(text[a:b], text[max(0, a - 12) : a], text[b : b + 2])))


class SpanField:
    """A semi-Markov conditional random field whose segments are single plain tokens or whole spans of a kind."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))
        #: Score of two spans without a token between them.
        self.adjacent = -2.0

    def scores(self, features: tuple[str, ...]) -> list[float]:
        """Score of a span for each kind; a plain token scores 0."""
        rows = [self.weights[f] for f in features if f in self.weights]
        return [sum(column) for column in zip(*rows, strict=True)] if rows else [0.0] * len(KINDS)

    def decode(self, window: Window) -> list[tuple[int, int, int]]:
        """The best segmentation's spans: (kind, start token, end token)."""
        n = len(window.tokens)
        plain, span = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1)
        best: list[tuple[int, int] | None] = [None] * (n + 1)
        for j in range(1, n + 1):
            plain[j] = max(plain[j - 1], span[j - 1])
            for i, features in window.spans[j]:
                scores = self.scores(features)
                top = max(range(len(scores)), key=scores.__getitem__)
                if (total := max(plain[i], span[i] + self.adjacent) + scores[top]) > span[j]:
                    span[j], best[j] = total, (top, i)
        found, j, in_span = [], n, span[n] > plain[n]
        while j > 0:
            if in_span:
                kind, i = best[j]
                found.append((kind, i, j))
                in_span = span[i] + self.adjacent > plain[i]
                j = i
            else:
                j -= 1
                in_span = span[j] > plain[j]
        return found[::-1]

    def learn(self, window: Window, truth: set[tuple[int, int, int]], rate: float) -> None:
        """One step up the conditional likelihood of the true segmentation (forward-backward over spans)."""
        n = len(window.tokens)
        scored = [[(i, f, self.scores(f)) for i, f in spans] for spans in window.spans]
        plain, span = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1)
        for j in range(1, n + 1):
            plain[j] = _log_sum([plain[j - 1], span[j - 1]])
            span[j] = _log_sum(
                [_log_sum([plain[i], span[i] + self.adjacent]) + s for i, _, scores in scored[j] for s in scores]
            )
        total = _log_sum([plain[n], span[n]])
        # Mass of all ways from token i to the end, after a plain token or after a span.
        after_plain, after_span = [-math.inf] * n + [0.0], [-math.inf] * n + [0.0]
        following: list[list[float]] = [[] for _ in range(n + 1)]
        for j in range(n, -1, -1):
            if j < n:
                entered = _log_sum(following[j])
                after_plain[j] = _log_sum([after_plain[j + 1], entered])
                after_span[j] = _log_sum([after_plain[j + 1], entered + self.adjacent])
            for i, _, scores in scored[j]:
                following[i] += [s + after_span[j] for s in scores]
        for j in range(1, n + 1):
            for i, features, scores in scored[j]:
                reached = _log_sum([plain[i], span[i] + self.adjacent]) + after_span[j] - total
                for kind, s in enumerate(scores):
                    step = ((kind, i, j) in truth) - math.exp(min(0.0, reached + s))
                    if abs(step) > 1e-4:
                        for f in features:
                            self.weights[f][kind] += rate * step


def _log_sum(values: list[float]) -> float:
    top = max(values, default=-math.inf)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def _sentence(rng: random.Random) -> tuple[str, list[Span]]:
    """An invented sentence with personal data and with numbers that are none."""

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("abcdefghilmnoprstuvéñü", k=rng.randint(2, 9)))

    def card(right: bool) -> str:
        number = digits(15)
        check = next(c for c in "0123456789" if passes_luhn(number + c))
        number += check if right else str((int(check) + rng.randint(1, 9)) % 10)
        return number if rng.random() < 0.6 else " ".join(re.findall("....", number))

    def entity(kind: str) -> str:
        a, b = word().encode("ascii", "ignore").decode() or "x", word().encode("ascii", "ignore").decode() or "y"
        if kind == "email":
            return f"{a}{rng.choice(['', '.', '_'])}{digits(2)}{rng.choice(['@', '@', ' [at] '])}{b}.example.com"
        if kind == "ip":
            return ".".join(str(rng.randint(0, 255)) for _ in range(4))
        if kind == "card":
            return card(True)
        if kind == "phone" and rng.random() < 0.5:
            sign = rng.choice("  -")
            pairs = sign.join([f"0{digits(1)}", *(digits(2) for _ in range(4))])
            return rng.choice([pairs, pairs, f"0{digits(2)} {digits(4)} {digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}"])
        if kind == "phone":
            end = f"{digits(3)}-{digits(4)}"
            return rng.choice([f"+{digits(1)} ({digits(3)}) {end}", f"({digits(3)}) {end}", f"+{digits(2)} {digits(9)}"])
        if rng.random() < 0.5:
            upper, mixed = string.ascii_uppercase, string.ascii_letters
            return rng.choice([
                "".join(rng.choices(upper, k=rng.randint(8, 14))) + digits(1) + "".join(rng.choices(upper, k=rng.randint(5, 9))),
                "".join(rng.choices(upper + "234567", k=20)),
                "".join(rng.choices(mixed + "0123456789", k=rng.choice([24, 36, 40]))),
                "".join(rng.choices(mixed, k=rng.choice([24, 32]))),
                "".join(rng.choices("aghkpst", k=3)) + "_" + "".join(rng.choices(mixed + "0123456789", k=36)),
                "/".join("".join(rng.choices(mixed + "0123456789", k=k)) for k in (13, 7, 18)),
            ])
        return "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 40, 64])))

    text, spans = word(), []
    for _ in range(rng.randint(1, 4)):
        text += "".join(f" {word()}" for _ in range(rng.randint(0, 3)))
        if rng.random() < 0.55:
            kind = rng.choice(KINDS)
            lead = rng.choice([" token = \"", " key: ", " secret=", " password: '", " "]) if kind == "secret" else " "
            text += lead
            value = entity(kind)
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", ".", ",", '"'])
        else:
            text += " " + rng.choice(
                [digits(4), f"{digits(2)}.{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(2)}", card(False), digits(8),
                 f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(3)},{digits(3)}", f"{word()}{digits(3)}", digits(12),
                 f"{digits(2)}:{digits(2)}:{digits(2)}", f"$ {digits(3)}.{digits(2)}", f"{digits(3)}-{digits(3)}",
                 f"@{word()}", f"{digits(3)} {digits(4)} {digits(3)}", digits(1), digits(2), f"{digits(2)} {digits(2)} {digits(4)}",
                 " ".join(str(rng.randint(10, 99)) for _ in range(rng.randint(3, 8))), f"{digits(4)} {digits(4)}",
                 "".join(word().title() for _ in range(5)) + digits(1), "/".join(word() for _ in range(4)) + digits(2),
                 "-".join([word(), word(), digits(2), word(), word()]), "".join(word() for _ in range(4)),
                 "".join(word() for _ in range(5)).capitalize(), f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}",
                 "_".join([word(), word(), digits(1), word()])]
            )
    return f"{text} {word()}", spans


@lru_cache(maxsize=1)
def train_field(sentences: int = 900, rounds: int = 4, seed: int = 7) -> SpanField:
    """Fit the field to invented sentences, whose personal data is known exactly."""
    rng, field, examples = random.Random(seed), SpanField(), []
    for _ in range(sentences):
        text, spans = _sentence(rng)
        window = Window(text)
        first, last = {a: i for i, (a, _) in enumerate(window.tokens)}, {b: i + 1 for i, (_, b) in enumerate(window.tokens)}
        examples.append((window, {(KINDS.index(s.kind), first[s.start], last[s.end]) for s in spans}))
    for k in range(rounds):
        for window, truth in examples:
            field.learn(window, truth, 0.3 / (1 + k))
    return field


def _windows(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of each window to decode, and where the next one takes over; long stretches have several."""
    bounds: list[list[int]] = []
    for m in _CLUE.finditer(text):
        if bounds and m.start() - _CONTEXT <= bounds[-1][1]:
            bounds[-1][1] = max(bounds[-1][1], m.end() + _CONTEXT)
        else:
            start = max(0, m.start() - _CONTEXT)
            least = max(0, start - 256, bounds[-1][1] if bounds else 0)
            while start > least and not text[start - 1].isspace():
                start -= 1
            bounds.append([start, m.end() + _CONTEXT])
        if bounds[-1][1] < len(text) and not text[bounds[-1][1] - 1].isspace():
            bounds[-1][1] = _TO_BLANK.match(text, bounds[-1][1]).end()
    for start, end in bounds:
        while end - start > _WINDOW:
            yield start, start + _WINDOW, start + _WINDOW - _OVERLAP // 2
            start += _WINDOW - _OVERLAP
        yield start, end, end


def field_spans(text: str, field: SpanField) -> list[Span]:
    """Spans that the field finds in a text, whose length is no limit."""
    found: list[Span] = []
    done = 0
    for start, end, until in _windows(text):
        window = Window(text[start:end])
        for kind, i, j in field.decode(window):
            span = Span(KINDS[kind], start + window.tokens[i][0], start + window.tokens[j - 1][1])
            if done <= span.start < until:
                found.append(span)
                done = span.end
        done = max(done, until)
    return found


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: those and the field's that touch none of them; by kind, then start."""
    fixed = pattern_spans(text)
    taken = sorted((s.start, s.end) for s in fixed)
    more, k = [], 0
    for span in sorted(field_spans(text, field), key=lambda s: s.start):
        while k < len(taken) and taken[k][1] <= span.start:
            k += 1
        if k == len(taken) or taken[k][0] >= span.end:
            more.append(span)
    order = {kind: i for i, kind in enumerate(KINDS)}

    def rank(span: Span) -> tuple[int, int, int]:
        return order[span.kind], span.start, span.end

    return sorted(fixed, key=rank), sorted(fixed + more, key=rank)


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in each whole text: doc_id, ``patterns`` (by fixed patterns alone) and ``spans`` (all).

    Both are lists of (kind, start, end) in code points, end excluded, by kind
    and start. A null or empty text has none; repeated rows are searched one by
    one; the documents' other columns are dropped.
    """
    weights, adjacent = dict((field := train_field()).weights), field.adjacent
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanField()
        own.weights, own.adjacent = weights, adjacent
        for batch in batches:
            pairs = [find_spans(text.as_py() or "", own) for text in batch.column(1)]
            columns = [pa.array([[s._asdict() for s in pair[i]] for pair in pairs], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], ["doc_id", "patterns", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, patterns {SPANS}, spans {SPANS}")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; spans that overlap become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; all columns and rows stay, null texts too."""
    weights, adjacent = dict((field := train_field()).weights), field.adjacent
    at = documents.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanField()
        own.weights, own.adjacent = weights, adjacent
        for batch in batches:
            old = batch.column(at)
            new = [t and redact(t, find_spans(t, own)[1]) for t in (x.as_py() for x in old)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, old.type))

    return documents.mapInArrow(replace, documents.schema)
