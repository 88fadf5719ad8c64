"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm import hard_negatives
from wattlake.llm.hard_negatives import PackedVectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, dims string, score string, question string"


def vectors(n: int, dims: int, seed: int) -> list[tuple]:
    """Made-up vectors: close ones, equal ones, and rows that can't be scored."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(3)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        spread = rng.choice([0, 0.1, 0.5])
        rows.append((i, [float(np.float32(x + rng.uniform(-spread, spread))) for x in centre], rng.randrange(3)))
    odd = [None, [], [None] * dims, [math.nan] * dims, [math.inf] * dims, [1e20] * dims, [0.5] * (dims + 1)]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    rows += [(n + 20, rows[0][1], None), (None, rows[0][1], 1), rows[3], (5, rows[6][1], 9)]
    return [(*r, "a", None, "b") for r in rows]


def expected(rows, every: int) -> list[tuple]:
    best = {}
    for i, v, label, *_ in rows:
        if i is None or not v or label is None or any(x is None or not abs(x) < 1e6 for x in v):
            continue
        row = (str(label), [math.floor(256 * x) for x in v])
        best[i] = min(best.get(i, row), row)
    out = []
    for a, (label, vector) in best.items():
        if a % every:
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, v)), i, other)
            for i, (other, v) in best.items()
            if i != a and len(v) == len(vector)
        )
        for s, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-n, i) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s]
            out += [(a, p, k, i, -s, n) for k, (n, i) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 16384, 2_000_000), (4, 30, 50)])
def test_matches_a_plain_search(spark, monkeypatch, request, blocks):
    for name, value in zip(("ANCHOR_ROWS", "CANDIDATE_ROWS", "SCORES_AT_A_TIME"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    # As on large tables, where groups are spread over partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    rows = vectors(150, 4, 3)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    want = expected(rows, 10)
    assert len(want) > 100
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("size", [1, 200, 2**20, 2**28])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    for low in (-size, 0, size // 2):
        rows, anchor = rng.integers(low, size + 1, (37, 5)), rng.integers(low, size + 1, 5)
        shift = -int(anchor.min())
        packed = PackedVectors(rows, int(anchor.max()) + shift)
        assert packed.scores((anchor + shift).tolist(), shift).tolist() == (rows @ anchor).tolist()


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).collect() == []
