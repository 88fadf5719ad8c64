"""SimHash fingerprints and components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from wattlake.llm.components import component_labels
from wattlake.llm.simhash_dedup import near_duplicates


def _bits(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    n = min(3, len(words))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _component_ids(nodes: list, links) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("block_rows", [4_000, 3])
def test_components_match_all_pairs(documents, odd_documents, monkeypatch, block_rows):
    monkeypatch.setattr("wattlake.llm.simhash_dedup.BLOCK_ROWS", block_rows)
    bits = [(r[0], _bits(r[1])) for r in odd_documents]
    prints = sorted({b for _, b in bits})
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    label = _component_ids(prints, links)
    first = {}
    for i, b in bits:
        if i is not None:
            first[label[b]] = min(i, first.get(label[b], i))
    want = [(i, f"{b:016x}", first.get(label[b])) for i, b in bits]
    got = near_duplicates(documents).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_dense_groups_of_fingerprints(spark, monkeypatch):
    """Fingerprints made up for the test: a tree of steps of up to three bits."""
    from wattlake.llm import simhash_dedup as s

    rng = random.Random(3)
    prints = [rng.getrandbits(63) for _ in range(200)]
    for _ in range(600):
        x = rng.choice(prints)
        for bit in rng.sample(range(63), rng.randint(1, 3)):
            x ^= 1 << bit
        prints.append(x)
    prints = sorted(set(prints))
    want = _component_ids(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3])
    keyed = s._keyed(spark.createDataFrame([(p,) for p in prints], "bits long"))
    links = s.block_pairs(keyed, "key", "bits", 10).groupBy("key").applyInArrow(lambda t: s._links(t, 3), "a long, b long")
    labels = {r.node: r.label for r in component_labels(links).collect()}
    assert {p: labels.get(p, p) for p in prints} == want


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).collect() == []
