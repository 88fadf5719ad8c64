"""Language-model scores: exact counts, sound probabilities, and better than counts alone."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm import lm_scoring, recurrent
from wattlake.llm.recurrent import GatedModel, Lanes

def held_out():
    return F.col("doc_id") % 3 == 2


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), " "]


@pytest.mark.parametrize("bundle_bytes, bucket_words", [(8_000_000, 1_000_000), (500, 40)])
def test_counts_and_base_scores(spark, documents, odd_documents, monkeypatch, request, bundle_bytes, bucket_words):
    monkeypatch.setattr(lm_scoring, "BUNDLE_BYTES", bundle_bytes)
    monkeypatch.setattr(lm_scoring, "BUCKET_WORDS", bucket_words)
    monkeypatch.setattr(lm_scoring, "VOCABULARY", 6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    counts = Counter(t for i, text, *_ in odd_documents if i is None or i % 3 != 2 for t in tokens(text))
    n = sum(counts.values())
    want = []
    for i, text, *_ in odd_documents:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own)
        want.append((i or -1, i is not None and i % 3 == 2, len(own), sum(counts[t] > 0 for t in own), n, round(base, 6)))
    got = lm_scoring.score_documents(documents, held_out()).collect()
    assert sorted((r[0] or -1, *r[1:5], round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_held_out_texts_score_better_than_by_counts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    scores = lm_scoring.score_documents(docs, held_out()).where("held_out")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.98 * base


def test_no_documents_and_nothing_to_learn_from(spark, documents, no_documents):
    assert lm_scoring.score_documents(no_documents, held_out()).collect() == []
    rows = lm_scoring.score_documents(documents, F.lit(True)).collect()
    assert len(rows) == documents.count()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)}


@pytest.fixture
def model():
    counts = np.array([5, 9, 4, 3, 2, 2, 1, 1], float)
    return GatedModel(counts, np.array([0, 1, 4, 8]), 1)


def texts(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up texts in which token 2 is always followed by 5."""
    rng = np.random.default_rng(seed)
    sizes, out = [], []
    for _ in range(n):
        words = [t for w in rng.choice([0, 2, 3, 4, 6, 7], rng.integers(0, 90)) for t in ([2, 5] if w == 2 else [w])]
        out += [*words, 1]
        sizes.append(len(words) + 1)
    return np.array(out), np.array(sizes)


def test_next_token_probabilities_add_up_to_one(model):
    prefix = [3, 2, 5]
    total = 0
    for token in range(8):
        lanes = Lanes(np.array([*prefix, token]), np.array([4]), 1)
        total += math.exp(model.log_probabilities(lanes)[-1])
    assert total == pytest.approx(1, abs=1e-5)


def test_lanes_and_windows_change_no_score(model, monkeypatch):
    found = []
    for n_lanes, window in ((1, 1000), (7, 5), (64, 32)):
        monkeypatch.setattr(recurrent, "WINDOW", window)
        lanes = Lanes(*texts(1, 40), n_lanes)
        scores = np.add.reduceat(model.log_probabilities(lanes), np.cumsum(lanes.sizes) - lanes.sizes)
        found.append(scores[np.argsort(lanes.texts)])
    assert np.allclose(found[0], found[1], atol=1e-3) and np.allclose(found[0], found[2], atol=1e-3)


def test_gradients_match_differences(model, monkeypatch):
    """A step along one weight changes the loss as its gradient says."""
    lanes = Lanes(*texts(2, 6), 3)
    monkeypatch.setattr(recurrent, "WINDOW", 200)
    gradients = {}
    monkeypatch.setattr(GatedModel, "_step", lambda self, layer, at, g: gradients.setdefault(layer, []).append((at, g)))
    model.train(lanes)
    scale = recurrent.WINDOW * recurrent.TRAINING_LANES
    for layer, parts in gradients.items():
        full = np.zeros_like(model.layers[layer])
        for at, gradient in parts:
            full[at] = gradient * scale
        place = np.unravel_index(np.abs(full).argmax(), full.shape)
        losses = []
        for move in (0.01, -0.02):
            model.layers[layer][place] += move
            losses.append(-model.log_probabilities(lanes).sum())
        model.layers[layer][place] += 0.01
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(full[place], rel=0.02), layer


def test_learns_what_follows(model):
    lanes = Lanes(*texts(3, 3000), recurrent.TRAINING_LANES)
    before = model.log_probabilities(lanes).mean()
    for _ in range(3):
        model.train(lanes)
    after = model.log_probabilities(lanes)
    assert after.mean() > before + 0.1
    assert after[lanes.tokens == 5].mean() > math.log(0.9)
