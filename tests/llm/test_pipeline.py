"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = {"en": "the and of river stone house walks green".split(), "fr": "le et de rivière pierre maison vert où".split()}

    def prose(lang, n=60):
        return " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") for _ in range(n))

    texts = [(prose(lang), lang) for lang in ("en", "fr") for _ in range(12)]
    item = prose("en", 30)
    # Copies, a leaked item, no language, an unlabelled text and a credential made up for the test.
    texts += [texts[0], texts[0], (f"{prose('en')} {item} x", "en"), ("123 !", "en"), (None, None), (prose("fr"), None)]
    texts += [(f"{prose('en')} password=hunter2hunter2", "en")]
    rows = [(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [*range(24), 29, 30]
    assert got[29].lang == "fr"
    assert got[30].text.endswith(" [assign]") and got[30].n_chars == len(got[30].text)
    assert all(r.exact and len(r.ids) for r in got.values())


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, _id long, text_key string, ids string, Row int"


def _tables(spark, folder, texts):
    """Documents of (id, text) with further columns, and one benchmark item."""
    rows = [(i, t, "en", None, len(t or ""), 0.5, 7, "own", "mine", 3) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    item = "seven grey geese crossed the frozen lake before anyone woke up"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item


def test_clashing_names_repeated_rows_and_ids(spark, tmp_path):
    rng = random.Random(9)

    def prose():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))

    a, b, c, d = (prose() for _ in range(4))
    leak = f"{prose()} seven grey geese crossed the frozen lake before anyone woke up"
    # The credential is made up for the test.
    secret = f"{prose()} token=hunter2hunter2"
    texts = [(2, a), (2, a), (1, a), (None, a), (None, b), (None, b), (5, c), (5, d), (5, leak), (None, leak), (None, secret), (8, None), (9, "")]
    _tables(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, str(tmp_path))
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    rows = docs.collect()
    want = [(1, a), (None, b), (5, c), (5, d), (None, secret.replace("token=hunter2hunter2", "[assign]"))]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in rows))) == sorted(map(repr, want))
    assert {(r.score, r._id, r.text_key, r.ids, r.Row) for r in rows} == {(0.5, 7, "own", "mine", 3)}


def test_no_documents(spark, tmp_path):
    _tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
