"""Secret spans and ownership counts. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from wattlake.llm.queries import document_secrets
from wattlake.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

OWN = "Zk3vQ9xLmT7bW2cR8nYd"
SHARED = "Ab1Cd2Ef3Gh4Ij5Kl6Mn"
SCHEMA = "doc_id long, text string, source string, found string, secret string"


def _spans(text):
    return [(k, text[a:b]) for k, a, b, _ in find_secrets(text)]


def test_patterns():
    assert _spans('PassWord" : "hunter2hunter2" x') == [("assign", 'PassWord" : "hunter2hunter2')]
    assert _spans("token=short api_key=abcdefghijkl") == [("assign", "api_key=abcdefghijkl")]
    # A match that is too short still uses up its characters.
    assert _spans("token=secret: abcdefghijklmno") == []
    assert _spans("é AKIA" + "B2" * 7 + " AKIA123") == [("access", "AKIA" + "B2" * 7)]
    assert _spans("0123456789abcdef 0123456789abcde") == [("hex", "0123456789abcdef")]
    key = "secret=" + "0a" * 10
    assert _spans(key) == [("assign", key), ("hex", "0a" * 10)]
    assert _spans("ſecret=abcdefghijklmnop") == []
    assert find_secrets("") == []


def _plain_spans(text):
    """Fixed patterns tried at each position in turn."""
    name = r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?"""
    kinds = {
        "assign": (re.compile(f"(?ai:{name})([A-Za-z0-9+/_.=-]+)"), 1, 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
        "hex": (re.compile("[0-9a-f]+"), 0, 16),
    }
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(kinds.items()):
        at = 0
        while at < len(text):
            m = pattern.match(text, at)
            if m and len(m[group]) >= least:
                found.append((at, rank, f"{kind}:{at}:{m.end()}"))
            at = m.end() if m else at + 1
    return [span for _, _, span in sorted(found)]


def test_every_column_matches_a_plain_scan(spark, tmp_path):
    rng = random.Random(3)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", "AKIA", "=", ": ", '"', "'", " ", "é", "\n", "0a1b2c3d", "Zk3vQ9xL", "ABCD1234", "-", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [None]
    docs = spark.createDataFrame([(i, t, f"owner{i % 5}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_secrets(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        want = _plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == want
        counts = [sum(s.startswith(kind) for s in want) for kind in ("assign", "access", "hex")]
        assert [r.n_assign, r.n_access, r.n_hex] == counts


def test_time_grows_with_the_text():
    line = f"{'0a' * 20} sha512-{OWN}{SHARED}\n"
    start = time.process_time()
    assert len(find_secrets(line * 40_000)) == 80_000
    assert time.process_time() - start < 20


def test_ownership(spark):
    rows = [(i, f"use {SHARED} here", f"owner{i}", None, None) for i in range(4)]
    rows += [(10, f"mine {OWN}", "owner1", None, None), (11, f"mine {OWN}", None, None, None)]
    rows += [(12, None, "owner1", None, None), (13, "", None, None, None), (None, OWN, "owner1", None, None), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = scan_secrets(docs).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [(s.kind, s.owners, s.copies) for s in r.found] for r in got}
    assert found == {**dict.fromkeys(range(4), []), 10: [("random", 2, 3)], 11: [("random", 2, 3)], 12: [], 13: [], None: [("random", 2, 3)]}
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert texts[10] == "mine [random]" and texts[0] == rows[0][1] and texts[12] is None


def test_fixed_patterns_are_live_or_copied(spark, tmp_path):
    rows = [(i, f"set password={SHARED} here", f"owner{i}", None, None) for i in range(4)]
    rows += [(10, f"my token={OWN} and password={SHARED}", "owner1", None, None), (11, "none", "owner1", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert [got[i].verdicts for i in (0, 10, 11)] == ["copied:4:5", "live:1:1,copied:4:5", ""]
    assert [got[i].n_assign for i in (0, 10, 11)] == [1, 2, 0]
    texts = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert texts[0] == "set [copied assign] here" and texts[10] == "my [assign] and [copied assign]"


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert scan_secrets(docs).collect() == [] and redact_secrets(docs).collect() == []
