"""Manifest proofs against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest

from wattlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received int, digest string, item int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def prove(nodes: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """The root over ``nodes`` and each node's siblings with whether they come first."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, own in enumerate(members):
            other = at ^ 1
            for i in own:
                paths[i].append((nodes[other] if other < len(nodes) else "", at % 2 == 1))
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        groups.append((own, *prove([leaf(r) for r in own])))
    root, tops = prove([subroot for _, subroot, _ in groups])
    out = []
    for (own, subroot, paths), top in zip(groups, tops, strict=True):
        for r, path in zip(own, paths, strict=True):
            folded = leaf((*r[:3], r[5], r[4]))
            for sibling, first in path + top:
                folded = sha(sibling, folded) if first else sha(folded, sibling)
            siblings = sha(*(s for s, _ in path + top))
            out.append((r[0], leaf(r), subroot, root, siblings, folded, folded == root))
    return out


def documents(sizes: dict) -> list[tuple]:
    """Made-up rows; every third length differs on arrival."""
    rows = []
    for lang, n in sizes.items():
        for i in range(n):
            n_chars = None if i % 5 == 4 else i
            received = n_chars + 1 if i % 3 == 0 and n_chars is not None else n_chars
            text = None if i % 4 == 3 else "é" * i + str(lang)
            rows.append((i * 7 % 1009 + len(rows) * 2000, None, lang, n_chars, text, received, "own", 1))
    return rows


def key(row):
    return [(v is not None, str(v)) for v in row]


@pytest.mark.parametrize(
    "sizes, levels",
    [({"en": 1}, 10), ({"en": 37, None: 3, "": 1, "日本": 16}, 10), ({"en": 37, None: 3, "": 1, "fr": 17, "de": 2}, 2)],
)
def test_proofs_match_a_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = documents(sizes)
    if len(rows) > 1:
        rows += [rows[0], rows[5], (None, None, None, None, None, None, None, None)]
    got = manifest.verified_documents(spark.createDataFrame(rows, SCHEMA), {"n_chars": "received"}).collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)
    assert {r.verified for r in got} == ({True, False} if len(rows) > 1 else {False})


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_unchanged_documents_lead_to_the_root(spark, documents):
    proofs = manifest.build_manifest(documents)
    lost = proofs.where(manifest.folded(proofs.leaf, proofs.path) != proofs.root)
    assert proofs.count() == documents.count() and lost.count() == 0
