"""Window and word hashes against the sequences that they stand for."""

from __future__ import annotations

import random

import numpy as np

from wattlake.llm import hashing
from wattlake.llm.hashing import BYTE_CODES, distinct, least_of_each, window_hashes, word_bounds, word_hashes


def test_equal_windows_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(hashing, "_CHUNK", 50)
    rng = random.Random(6)
    data = bytes(rng.choice(b"ab") for _ in range(1234))
    lengths = (1, 2, 3, 7, 7, 13, 44, 100)
    for length, hashes in zip(lengths, window_hashes(BYTE_CODES[np.frombuffer(data, np.uint8)], *lengths), strict=True):
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        assert len(hashes) == len(windows)
        assert len(set(zip(windows, hashes, strict=True))) == len(set(windows)) == len(set(hashes))
    short = window_hashes(BYTE_CODES[:5], 3, 9)
    assert [len(h) for h in short] == [3, 0]


def test_words():
    data = "a bc\n\n bc é\x1cx  y".encode()
    array = np.frombuffer(data, np.uint8)
    starts, ends = word_bounds(array, np.array([0]))
    words = [data[a:b] for a, b in zip(starts, ends, strict=True)]
    assert words == data.split()
    hashes = word_hashes(array, starts, ends)
    assert hashes[1] == hashes[2] and len(set(hashes)) == len(set(words))


def test_first_places():
    hashes = np.array([5, 3, 5, 9, 3, 5], np.uint64)
    values, again = distinct(hashes)
    assert (values.tolist(), again.tolist()) == ([3, 5, 9], [3, 5])
    assert least_of_each(hashes, np.array([4, 7, 2, 8, 6, 3])).tolist() == [2, 6, 2, 8, 6, 2]
    assert not any(map(len, distinct(hashes[:0]))) and not len(least_of_each(hashes[:0], hashes[:0]))
