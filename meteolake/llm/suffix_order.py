"""Deep-shallow sorting of suffixes, vectorised over all groups of a task.

Suffixes are first split by multikey quicksort, eight bytes as one key, down to a shallow
depth.  Groups that still share their whole prefix are then ordered by blind tries: a node
keeps only the depth and byte where a suffix leaves its first member, so each suffix is read
once per node.  Suffixes are compared over a fixed number of bytes.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3
#: Marks a suffix that never leaves its node's first member; larger than any depth times 256.
ALIKE = 1 << 40


def leading_byte(x: np.ndarray) -> np.ndarray:
    """Index of the first byte that is not zero, from the left."""
    top = x & ~(x >> np.uint64(1))  # leaves the highest bit but nothing that rounds up to the next
    return ((64 - np.frexp(top.astype(float))[1]) // 8).astype(np.uint64)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The big-endian number at each place; places beyond the end read as zero bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for shift, step in ((8, 1), (16, 2), (32, 4)):
        padded = (padded[:-step] << np.uint64(shift)) | padded[step:]
    return padded[: len(data)]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at `starts`, and where one equals the one before it over `depth` bytes.

    Each suffix must have `depth` bytes left.  Equal suffixes come in any order.
    """
    keys = eight_bytes(data)
    n = len(starts)
    order, group = np.arange(n), np.zeros(n, np.int64)
    words = -(-depth // 8)
    last = np.uint64((2**64 - 1) ^ (2 ** (8 * (8 * words - depth)) - 1))

    def word(which: np.ndarray, j: int) -> np.ndarray:
        found = keys[starts[which] + 8 * j]
        return found & last if j == words - 1 else found

    def shared(at: np.ndarray) -> np.ndarray:
        """Of ascending places that hold whole groups, those in groups of two or more."""
        again = group[at][1:] == group[at][:-1]
        return at[np.append(again, False) | np.append(False, again)] if len(at) else at

    def refine(at: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Order the places `at` by value within their groups; a group is named by its first place."""
        move = np.lexsort((value, group[at]))
        order[at], value, own = order[at][move], value[move], group[at]
        new = np.append(True, (own[1:] != own[:-1]) | (value[1:] != value[:-1]))
        group[at] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        return value

    at = order.copy()
    for j in range(min(SHALLOW_WORDS, words)):
        if len(at):
            refine(at, word(order[at], j))
            at = shared(at)
    alike = np.zeros(n, bool)
    alike[at] = words <= SHALLOW_WORDS
    while len(at) and words > SHALLOW_WORDS:
        own, first = order[at], order[group[at]]
        value = np.full(len(at), ALIKE)
        rest = np.arange(len(at))
        for j in range(SHALLOW_WORDS, words):
            a, b = word(own[rest], j), word(first[rest], j)
            away = np.flatnonzero(a != b)
            a, b = a[away], b[away]
            byte = leading_byte(a ^ b)
            letter = (a >> (np.uint64(56) - np.uint64(8) * byte)) & np.uint64(255)
            depth = (8 * j + byte.astype(np.int64)) * 256
            value[rest[away]] = np.where(a < b, depth, 2 * ALIKE - depth) + letter.astype(np.int64)
            rest = np.delete(rest, away)
        value = refine(at, value)
        alike[at[value == ALIKE]] = True
        at = shared(at[value != ALIKE])
    return order, np.append(False, alike[1:] & (group[1:] == group[:-1]))[:n]
