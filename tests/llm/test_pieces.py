"""Segmentations and token counts against all ways to cut a word; exact round trips."""

from __future__ import annotations

import random

import pytest

from wattlake.llm.pieces import (
    OWN_MARK,
    Encoder,
    best_segmentations,
    decode,
    decode_texts,
    default_model,
    encode_texts,
    load_vocabulary,
    pre_tokens,
    segmentations,
)
from wattlake.llm.queries import encoded_documents
from wattlake.llm.token_counts import count_tokens, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_model())


def _all_ways(word, v):
    """(score, ids) of every segmentation."""
    if not word:
        return [(0.0, ())]
    ways = []
    for end in range(1, len(word) + 1):
        piece = v.endings.get(word[:end])
        if piece is None and end == 1:
            piece = (v.unknown, tuple(v.byte_ids[b] for b in word[0].encode()))
        if piece:
            ids = piece[1] if isinstance(piece[1], tuple) else (piece[1],)
            ways += [(piece[0] + s, ids + rest) for s, rest in _all_ways(word[end:], v)]
    return ways


WORDS = ["▁the", "▁walking", "▁ththe", "▁▁▁an", "▁Überenß", "▁日本ꙮx", "▁", "\n", "x😀y"]


def test_n_best_are_the_best_of_all(vocabulary):
    for word in WORDS:
        ways = sorted(_all_ways(word, vocabulary), reverse=True)
        got = segmentations(word, 8, vocabulary)
        assert [s for s, _ in got] == pytest.approx([s for s, _ in ways[:8]])
        assert len({ids for _, ids in got}) == len(got)
        assert all(any(ids == i and abs(s - t) < 1e-9 for t, i in ways) for s, ids in got)


def test_words_segmented_together_match_the_search(vocabulary, monkeypatch):
    monkeypatch.setattr("wattlake.llm.pieces.TOGETHER", 500)
    rng = random.Random(6)
    words = [*WORDS, *("▁" + "".join(rng.choice("thenaingßꙮ😀日") for _ in range(rng.randint(0, 12))) for _ in range(400)), "x" * 900]
    together = list(best_segmentations(words, vocabulary))
    assert len(together) == len(words)
    for word, (ids, score, loss) in zip(words, together, strict=True):
        (best, own), *second = segmentations(word, 2, vocabulary)
        assert tuple(memoryview(ids).cast("i")) == own and score == pytest.approx(best)
        assert loss == pytest.approx(best - second[0][0] if second else float("inf"), abs=1e-9)
    assert list(best_segmentations([], vocabulary)) == []


def test_counts_are_those_of_the_best_path(vocabulary):
    rng = random.Random(4)
    words = {"▁" + "".join(rng.choice("thenaßꙮ") for _ in range(rng.randint(0, 7))) for _ in range(300)}
    counts = token_counts([*words, OWN_MARK], vocabulary)
    for word in words:
        ways = _all_ways(word, vocabulary)
        best = max(s for s, _ in ways)
        assert counts[word] in {len(ids) for s, ids in ways if s > best - 1e-9}
    assert counts[OWN_MARK] == 3


def test_whole_text_segmentations(vocabulary):
    text = "the walk an"
    parts = [_all_ways(w, vocabulary) for w in pre_tokens(text)]
    ways = {a[1] + b[1] + c[1]: a[0] + b[0] + c[0] for a in parts[0] for b in parts[1] for c in parts[2]}
    [(ids, scores, others)] = Encoder(vocabulary, 12).encode([text])
    assert scores == pytest.approx(sorted(ways.values(), reverse=True)[:12])
    found = [tuple(own.tolist()) for own in (ids, *others)]
    assert len(set(found)) == 12
    assert [ways[own] for own in found] == pytest.approx(scores)
    assert all(decode(own, vocabulary) == text for own in found)


def test_tables(documents, odd_documents, no_documents):
    encoded = encode_texts(documents, default_model())
    assert encoded.columns == [*documents.columns, "ids", "other_ids", "scores", "exact"]
    rows = encoded.collect()
    assert len(rows) == len(odd_documents) and all(r.exact for r in rows)
    vocabulary = load_vocabulary(default_model())
    assert all(len(r.scores) == len(r.other_ids) + bool(r.text) for r in rows)
    assert all(own != r.ids and decode(own, vocabulary) == r.text for r in rows for own in r.other_ids)
    assert all(r.other_ids for r in rows if "house" in (r.text or ""))
    back = decode_texts(encoded.drop("text"), default_model()).collect()
    assert sorted(r.text for r in back) == sorted(r[1] or "" for r in odd_documents)
    counted = count_tokens(documents.withColumn("n_tokens", documents.lang), default_model()).collect()
    assert len(counted) == len(rows)
    sizes = {(r.doc_id, r.text): len(r.ids) for r in rows}
    close = [abs(r.n_tokens - sizes[r.doc_id, r.text]) <= 0.01 * r.n_tokens for r in counted]
    assert all(close)
    assert encode_texts(no_documents, default_model()).collect() == []
    assert count_tokens(no_documents, default_model()).collect() == []


def test_documents_come_in_their_eight_best_segmentations(spark, tmp_path, vocabulary):
    text = "the old house stands by the river"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    [row] = encoded_documents(spark, str(tmp_path)).collect()
    found = {tuple(row.ids), *map(tuple, row.other_ids)}
    assert len(found) == len(row.scores) == 8 and row.scores == sorted(row.scores, reverse=True)
    assert all(decode(own, vocabulary) == text for own in found)


@pytest.mark.parametrize("text", ["▁", " ▁ x▁▁y ", "▁\n", "\0 a\tb\r\n", "  ", "😀" * 50, "x" * 5000])
def test_odd_texts_come_back(vocabulary, text):
    [(ids, scores, others)] = Encoder(vocabulary, 2).encode([text])
    assert decode(ids, vocabulary) == text
    assert len(scores) == 1 + len(others) and all(decode(own, vocabulary) == text for own in others)
