"""Texts cut at places where a subword tokenizer cuts too, so that pieces can be encoded one by one.

A chunk ends before a space that follows a character other than white space.
No token crosses such a place, whatever stands around it, so the tokens of a
text are those of its chunks in order. Chunks repeat as words do: each distinct
one of a batch is encoded once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: A longer chunk, as in scripts without spaces, is cut after a letter that something else follows.
LONG_CHUNK = 1 << 16
#: Last two bytes of the white-space characters beyond ASCII.
_WIDE_SPACE = np.array(
    [0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], dtype=np.uint16
)


def _merge(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distinct places of both, in order."""
    is_place = np.zeros(max(some[-1] if len(some) else 0, others[-1]) + 1, dtype=bool)
    is_place[some] = is_place[others] = True
    return np.flatnonzero(is_place)


def _cut_long(chunk: str, unbreakable: tuple[str, ...], joined: frozenset[str]) -> list[int]:
    """Bytes of each part of a long chunk.

    unbreakable: strings that stay whole. joined: pairs of characters that stay together.
    """
    parts, start = [], 0
    while len(chunk) - start > LONG_CHUNK:
        at = start + LONG_CHUNK
        while at < len(chunk):
            if chunk[at - 1].isalpha() and not chunk[at].isalnum() and chunk[at - 1 : at + 1] not in joined:
                around = [chunk[max(start, at - len(x) + 1) : at + len(x) - 1] for x in unbreakable]
                if not any(x in y for x, y in zip(unbreakable, around, strict=True)):
                    break
            at += 1
        parts.append(len(chunk[start:at].encode()))
        start = at
    return [*parts, len(chunk[start:].encode())]


def cut_chunks(
    raw: np.ndarray,
    offsets: np.ndarray,
    unbreakable: tuple[str, ...] = (),
    joined: frozenset[str] = frozenset(),
) -> tuple[pa.Array, np.ndarray]:
    """Chunks of the texts whose UTF-8 bytes lie in ``raw`` between ``offsets``, and the text of each.

    An empty text has no chunk.
    """
    cuts = np.flatnonzero((raw[1:] == 0x20) & (raw[:-1] > 0x20)) + 1
    wide = np.flatnonzero(raw[cuts - 1] >= 0x80)
    last_two = raw[cuts[wide] - 2].astype(np.uint16) << 8 | raw[cuts[wide] - 1]
    cuts = np.delete(cuts, wide[np.isin(last_two, _WIDE_SPACE)])
    bounds = _merge(cuts, offsets)
    long = np.flatnonzero(np.diff(bounds) > LONG_CHUNK)
    more = []
    for start, end in zip(bounds[long].tolist(), bounds[long + 1].tolist(), strict=True):
        parts = _cut_long(raw[start:end].tobytes().decode(), unbreakable, joined)
        more += (start + np.cumsum(parts[:-1])).tolist()
    if more:
        bounds = _merge(bounds, more)
    chunks = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(raw))
    per_text = np.diff(np.searchsorted(bounds, offsets))
    return chunks, np.repeat(np.arange(len(per_text)), per_text)
