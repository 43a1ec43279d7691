"""Suffix arrays of byte texts in NumPy, and equal strings across several of them."""

from __future__ import annotations

import numpy as np

#: Positions that Kasai's rule is applied to at once lie this far apart.
STRIDE = 64


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number; ``text`` ends in padding."""
    return np.ndarray(len(text) - 7, ">u8", text, 0, (1,))


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where a run of equal rows begins."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate(([True], changed)))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text``, in byte order, by Larsson and Sadakane's refinement.

    Suffixes are ranked by their first eight bytes. Each round then ranks those still tied by
    the rank of the suffix behind the part already compared, which doubles that part.
    """
    n = len(text)
    words = eight_bytes(np.concatenate((text, np.zeros(8, np.uint8))))[:n].astype(np.uint64)
    order = np.argsort(words, kind="stable")
    first = group_starts(words[order])
    sizes = np.diff(np.append(first, n))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, sizes)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    compared = 8
    # Suffixes that end within the compared part are tied only with ones that go on in zero bytes; the shorter comes first.
    while len(tied):
        at = order[tied]
        behind = at + compared
        follows = np.where(behind < n, rank[np.minimum(behind, n - 1)] + n, n - 1 - at)
        key = rank[at] * (2 * n) + follows
        turn = np.argsort(key, kind="stable")
        order[tied], key = at[turn], key[turn]
        first = group_starts(key)
        sizes = np.diff(np.append(first, len(tied)))
        rank[order[tied]] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        compared *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, ``limit`` at most, each suffix in ``order`` shares with the one before it.

    By Kasai's rule a suffix shares at most one byte less than the suffix one position
    earlier, so only what follows is compared. The rule runs along many stretches of the
    text side by side. The first suffix shares nothing.
    """
    n = len(text)
    words = eight_bytes(np.concatenate((text, np.zeros(limit + 16, np.uint8))))
    before = np.empty(n, np.int64)
    before[order] = np.concatenate(([n], order[:-1]))[:n]
    shared = np.zeros(n, np.int64)
    for step in range(min(STRIDE, n)):
        at = np.arange(step, n, STRIDE)
        if step:
            shared[at] = np.maximum(shared[at - 1] - 1, 0)
        while len(at):
            done = shared[at]
            differ = words[at + done].astype(np.uint64) ^ words[before[at] + done].astype(np.uint64)
            equal = sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(8))
            shared[at] = np.minimum(done + equal, np.minimum(limit, n - np.maximum(at, before[at])))
            at = at[(equal == 8) & (shared[at] == done + 8) & (shared[at] < limit)]
    return shared[order]


def least_owners(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int) -> list[np.ndarray]:
    """For each string of ``length`` bytes, the smallest owner of any equal string in any block.

    A block is a text, the starts of its strings and their owners. Each gets a suffix array of
    its own. The arrays are merged by looking up each block's distinct strings among those of
    the blocks before by binary search, so no more than one block is ever sorted at once.
    """
    found, strings_of, groups_of = [], [], []
    known, least_known = np.zeros(0, f"S{length}"), np.zeros(0, np.int64)
    for text, starts, owners in blocks:
        order = suffix_array(text)
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(common_prefixes(text, order, length) < length)
        names, groups = np.unique(group[starts], return_inverse=True)
        least = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(least, groups, owners)
        if len(blocks) == 1:
            return [least[groups]]
        sample = np.empty(len(names), np.int64)
        sample[groups] = starts
        strings = np.ascontiguousarray(text[sample[:, None] + np.arange(length)]).view(f"S{length}").ravel()
        place = np.searchsorted(known, strings)
        old = np.zeros(len(strings), bool)
        old[place < len(known)] = known[place[place < len(known)]] == strings[place < len(known)]
        least_known[place[old]] = np.minimum(least_known[place[old]], least[old])
        known, least_known = np.insert(known, place[~old], strings[~old]), np.insert(least_known, place[~old], least[~old])
        strings_of.append(strings)
        groups_of.append(groups)
    for strings, groups in zip(strings_of, groups_of):
        found.append(least_known[np.searchsorted(known, strings)][groups])
    return found
