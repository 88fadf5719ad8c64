"""Vector links and components against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wattlake.llm.embedding_dedup import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, node string"


def _rows():
    """Made-up vectors: tight groups, copies, chains of neighbours and unusable ones."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 12, 250)] + rng.normal(size=(250, 16)) * rng.uniform(0.02, 0.3, (250, 1))
    vectors = np.concatenate([base, near, np.repeat(base[:1], 30, 0), base[:5] * 7]).astype(np.float32)
    rows = [(int(i), v.tolist(), 1, None, None) for i, v in zip(rng.permutation(len(vectors)), vectors, strict=True)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [nan] * 16, [inf] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    return [*rows, rows[0], (None, rows[0][1], None, None, None)]


def _expected(rows, min_cosine):
    usable = {r[0]: np.array(r[1], float) for r in rows if r[0] is not None and r[1] and None not in r[1]}
    usable = {i: v / np.linalg.norm(v) for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    links = {i: [j for j, w in usable.items() if i != j and len(v) == len(w) and v @ w >= min_cosine] for i, v in usable.items()}
    out = set()
    for i in {r[0] for r in rows}:
        reached, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - reached
            reached |= new
            todo += new
        first = None if i is None else min(reached)
        out.add((i, len(links.get(i, [])), first, i is not None and i == first))
    return out


@pytest.mark.parametrize("block_rows", [2_000, 40])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr("wattlake.llm.embedding_dedup.BLOCK_ROWS", block_rows)
    rows = _rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len({r[0] for r in rows})
    assert {tuple(r) for r in got} == _expected(rows, 0.95)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 0.0], 0, None, None), (1, [2.0, 0.1], 0, None, None)], SCHEMA)
    assert {tuple(r) for r in near_duplicates(few).collect()} == {(1, 1, 1, True), (2, 1, 1, False)}
    assert near_duplicates(few.where("vec_id > 5")).collect() == []
