"""Hashes of spans: equal texts have equal ones wherever they stand, and long texts take little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from kindred.llm.spans import Hasher


def test_spans_of_a_long_text():
    data = np.tile(np.frombuffer(b"one two six ten ", np.uint8), 1 << 16)
    starts = np.arange(0, len(data), 4)
    tracemalloc.start()
    hashes = Hasher()(data, starts, starts + 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(hashes[:4].tolist())) == 4 and (hashes.reshape(-1, 4) == hashes[:4]).all()
    assert peak < 20 * len(data)
    across = Hasher()(data, np.array([0, 16]), np.array([1 << 19, (1 << 19) + 16]))  # spans far longer than a step
    assert across[0] == across[1]
