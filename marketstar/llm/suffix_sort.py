"""Deep-shallow suffix sorting: a multikey quicksort to a shallow depth, then blind tries for what still ties."""

from __future__ import annotations

import numpy as np

#: Bytes compared by the multikey quicksort before tries take over.
SHALLOW = 32
_WORD = 8


class BlindTrie:
    """Strings of one length by their branching positions only, with the places they were found at in the leaves.

    A branch is a list of its depth and its children by byte; a leaf is a pair of its string and places.
    """

    def __init__(self, text: bytes, place: int) -> None:
        self._root: list | tuple[bytes, list[int]] = (text, [place])

    @staticmethod
    def _common(a: bytes, b: bytes) -> int:
        """Length of the longest common prefix."""
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            if a[low:middle] == b[low:middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def add(self, text: bytes, place: int) -> None:
        """Insert a string; one that is there already gets a further place."""
        node = self._root
        while isinstance(node, list):  # down to any leaf, blindly
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(place)
            return
        shared, leaf = self._common(node[0], text), (text, [place])
        parent, other = None, node[0][shared]
        node = self._root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == shared:
            node[1][text[shared]] = leaf
            return
        branch = [shared, {other: node, text[shared]: leaf}]
        if parent is None:
            self._root = branch
        else:
            parent[1][text[parent[0]]] = branch

    def ordered(self) -> list[int]:
        """The places of all strings, smallest string first."""
        out, stack = [], [self._root]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack += [node[1][k] for k in sorted(node[1], reverse=True)]
            else:
                out += node[1]
        return out


def _partition(group: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of each group by side (0, 1 or 2), in their old order otherwise, and the number in each part."""
    sizes = np.bincount(group * 3 + side, minlength=3 * (int(group[-1]) + 1))
    begins = (np.cumsum(sizes) - sizes).reshape(-1, 3)
    within = np.empty(len(group), dtype=np.int64)
    for s in range(3):
        members = np.flatnonzero(side == s)
        before = np.cumsum(sizes[s::3]) - sizes[s::3]
        within[(begins[:, s] - before)[group[members]] + np.arange(len(members))] = members
    return within, sizes


def _quicksort(raw: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Order strings by their first `depth` bytes, and tell where in that order strings still tie.

    Each round splits every open group at the word of its middle member; the
    part equal to it goes on with the next word.
    """

    def words(members: np.ndarray, at: np.ndarray) -> np.ndarray:
        return raw[(starts[members] + at)[:, None] + np.arange(_WORD)].view(">u8").ravel().astype(np.uint64)

    n = len(starts)
    order, ties = np.arange(n), []
    if n < 2 or not depth:
        return order, [(0, n)] if n > 1 else []
    places, members, at, sizes = np.arange(n), order.copy(), np.zeros(n, dtype=np.int64), np.array([n])
    word = words(members, at)
    while len(places):
        group = np.repeat(np.arange(len(sizes)), sizes)
        pivot = word[np.cumsum(sizes) - sizes + sizes // 2][group]
        within, parts = _partition(group, (word >= pivot).astype(np.int64) + (word > pivot))
        members, word, at = members[within], word[within], at[within]
        order[places] = members
        part = np.repeat(np.arange(len(parts)), parts)
        same = part % 3 == 1
        at[same] += _WORD
        deep = np.flatnonzero((parts > 1) & (at[np.minimum(np.cumsum(parts) - parts, len(at) - 1)] == depth))
        first = places[(np.cumsum(parts) - parts)[deep]]
        ties += zip(first.tolist(), (first + parts[deep]).tolist(), strict=True)
        going = parts > 1
        going[deep] = False
        still = going[part]
        places, members, word, at, same = places[still], members[still], word[still], at[still], same[still]
        word[same] = words(members[same], at[same])
        sizes = parts[going]
    return order, ties


def sort_suffixes(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of `length` bytes at `starts`, all of which lie within the data.

    Returns the sorted order, and for each place in it whether the string equals the one before.
    """
    shallow = min(SHALLOW, length // _WORD * _WORD)
    raw = np.frombuffer(data, dtype=np.uint8)
    order, ties = _quicksort(raw, starts, shallow)
    equal = np.zeros(len(starts), dtype=bool)
    for first, last in ties:
        members = order[first:last].tolist()
        tails = [data[at + shallow : at + length] for at in starts[order[first:last]].tolist()]
        trie = BlindTrie(tails[0], 0)
        for i in range(1, len(tails)):
            trie.add(tails[i], i)
        ranked = trie.ordered()
        order[first:last] = [members[i] for i in ranked]
        equal[first + 1 : last] = [tails[a] == tails[b] for a, b in zip(ranked, ranked[1:], strict=False)]
    return order, equal
