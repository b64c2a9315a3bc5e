"""Which documents the n-gram join compares."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from kindred.llm.ngram_join import Parts, fingerprints


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_have_a_part_in_common(percent):
    draw, parts, compared = np.random.default_rng(7), Parts(percent), 0
    for turn in range(2000):
        size = int(draw.integers(2, 40 if turn % 2 else 500))
        most = size * (100 - percent) // 100 + 1
        one = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        other = np.concatenate([one[draw.integers(0, most + 1) :], draw.integers(0, 1 << 63, draw.integers(0, most + 1), dtype=np.uint64)])
        both = len(np.intersect1d(one, other))
        if 100 * both < percent * (len(one) + len(other) - both) or set(one) == set(other):
            continue
        names, counts = parts(np.concatenate([np.sort(one), np.sort(other)]), np.cumsum([0, len(one), len(other)]))
        assert set(names[: counts[0]]) & set(names[counts[0] :])
        compared += 1
    assert compared > 200


def test_common_phrases_make_no_candidates(spark):
    draw = random.Random(3)
    phrase = "all of these texts begin with the same words".split()
    texts = [" ".join([*phrase, *(f"w{draw.randrange(10**6)}" for _ in range(20))]) for _ in range(300)]
    rows = fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    filed = Counter(part for r in rows for part in r["parts"])
    assert sum(n * (n - 1) // 2 for n in filed.values()) < len(texts)
