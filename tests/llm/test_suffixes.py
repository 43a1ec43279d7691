"""Suffix arrays, common prefixes and merged owners against sorting and counting in Python."""

from __future__ import annotations

import numpy as np
import pytest

from spendcast.llm import repeated_text
from spendcast.llm.suffixes import common_prefixes, least_owners, suffix_array


def shared_length(a, b, limit):
    return next((k for k in range(limit) if k >= min(len(a), len(b)) or a[k] != b[k]), limit)


def test_suffix_arrays_equal_sorting():
    random = np.random.default_rng(1)
    for _ in range(200):
        text = random.integers(0, random.integers(1, 4), random.integers(1, 200)).astype(np.uint8)
        data, limit = text.tobytes(), int(random.integers(1, 60))
        order = suffix_array(text)
        suffixes = sorted(data[at:] for at in range(len(data)))
        assert [data[at:] for at in order] == suffixes
        assert common_prefixes(text, order, limit).tolist() == [0, *(
            shared_length(a, b, limit) for a, b in zip(suffixes, suffixes[1:]))]
    assert len(suffix_array(np.zeros(0, np.uint8))) == 0


def test_owners_across_blocks_equal_counting():
    random = np.random.default_rng(2)
    for n_blocks in (1, 2, 5) * 30:
        length, blocks, least = int(random.integers(1, 12)), [], {}
        for _ in range(n_blocks):
            text = random.integers(0, 2, random.integers(length, 80)).astype(np.uint8)
            starts = np.flatnonzero(random.random(len(text) - length + 1) < 0.7)
            blocks.append((text, starts, random.integers(0, 50, len(starts))))
            for at, owner in zip(starts, blocks[-1][2]):
                string = text[at:at + length].tobytes()
                least[string] = min(least.get(string, 99), owner)
        for (text, starts, _), got in zip(blocks, least_owners(blocks, length)):
            assert got.tolist() == [least[text[at:at + length].tobytes()] for at in starts]


@pytest.mark.parametrize("block_bytes", [300, 4_000_000])
def test_strings_of_pieces_in_any_number_of_blocks(monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    random = np.random.default_rng(3)
    passage = random.integers(97, 123, 90).astype(np.uint8)
    owners, texts = random.permutation(30), [passage[i % 7:i % 7 + 60 + i % 20] for i in range(30)]
    counts = np.array([len(t) - 49 for t in texts])
    joined = np.concatenate([*texts, np.zeros(58, np.uint8)])
    got = repeated_text.repeated_strings(joined, np.cumsum([0, *map(len, texts)])[:-1], counts, owners)
    strings = [(t[at:at + 50].tobytes(), owner) for t, owner in zip(texts, owners) for at in range(len(t) - 49)]
    least = {}
    for string, owner in strings:
        least[string] = min(least.get(string, 99), owner)
    assert got.tolist() == [least[string] < owner for string, owner in strings]
