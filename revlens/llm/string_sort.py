"""Deep-shallow sorting of byte strings that may share very long prefixes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SHALLOW = 48  # bytes sorted by multikey quicksort; the rest is left to blind tries


@dataclass
class _Branch:
    """Inner node of a blind trie: where its strings first differ, and a child for each byte found there."""

    depth: int
    children: dict[int, _Branch | list[int]] = field(default_factory=dict)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    lo, hi = 0, min(len(a), len(b))
    if a[:hi] == b[:hi]:
        return hi
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if a[lo:mid] == b[lo:mid]:
            lo = mid
        else:
            hi = mid
    return lo


def _byte(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else -1


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Positions of the strings in lexicographic order.

    A string walks down the trie looking only at branching bytes, is compared
    once with the string it arrives at, and branches off where they differ.
    """
    root: _Branch | list[int] = [0]
    for k in range(1, len(strings)):
        own, node = strings[k], root
        while isinstance(node, _Branch):
            node = node.children.get(_byte(own, node.depth)) or next(iter(node.children.values()))
        other = strings[node[0]]
        depth = common_prefix(own, other)
        if depth == len(own) == len(other):
            node.append(k)
            continue
        above, node = None, root
        while isinstance(node, _Branch) and node.depth < depth:
            above, node = node, node.children[_byte(own, node.depth)]
        if isinstance(node, _Branch) and node.depth == depth:
            node.children[_byte(own, depth)] = [k]
            continue
        split = _Branch(depth, {_byte(other, depth): node, _byte(own, depth): [k]})
        if above is None:
            root = split
        else:
            above.children[_byte(own, above.depth)] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [node.children[b] for b in sorted(node.children, reverse=True)]
        else:
            out += node
    return out


def sorted_order(rows: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lexicographic order of strings, and the common prefix of each with the one before it in that order.

    String i is the first ``size[i]`` bytes of ``rows[i]``, padded with zeros;
    the width is a multiple of eight. The multikey quicksort takes eight bytes
    as one character and splits all tied groups of a depth at once. Groups
    still tied at ``SHALLOW`` bytes go through a blind trie, unless they are
    all alike.
    """
    n = len(rows)
    order, tied = np.arange(n), np.zeros(n, dtype=np.int64)  # strings of a tied group share their group's first place
    keys = np.ascontiguousarray(rows[:, :SHALLOW]).view(">u8")
    for k in range(keys.shape[1]):
        alone = np.bincount(tied, minlength=n)[tied] == 1
        place = np.flatnonzero(~alone)
        if not len(place):
            break
        word = keys[order[place], k]
        turn = np.lexsort((word, tied[place]))
        order[place], word, group = order[place[turn]], word[turn], tied[place]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        tied[place] = place[np.flatnonzero(new)][np.cumsum(new) - 1]
    first = order[tied]
    differs = (size[order] != size[first]) | (rows[order] != rows[first]).any(axis=1)
    count = np.bincount(tied, minlength=n)
    for start in np.unique(tied[differs]):
        own = order[start: start + count[start]]
        order[start: start + len(own)] = own[blind_trie_order([rows[i, : size[i]].tobytes() for i in own])]
    shared = np.zeros(n, dtype=np.int64)
    if n > 1:
        unlike = rows[order[1:]] != rows[order[:-1]]
        prefix = np.where(unlike.any(axis=1), unlike.argmax(axis=1), rows.shape[1])
        shared[1:] = np.minimum(prefix, np.minimum(size[order[1:]], size[order[:-1]]))
    return order, shared
