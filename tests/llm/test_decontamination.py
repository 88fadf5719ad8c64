"""Contained benchmark items against a comparison of every document with every item."""

from __future__ import annotations

import re

from wattlake.llm.decontamination import contained_items, without_benchmark


def _shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _items(odd_documents):
    """Made-up items: passages of the documents, whole or with a change, and odd ones."""
    long = [r for r in odd_documents if r[1] and len(r[1].split()) > 60]
    items = []
    for i, r in enumerate(long[:24]):
        words = r[1].split()[5 : 5 + 12 + i]
        words[i % 12] = words[i % 12] if i % 3 else "changed"
        items.append((i, ", ".join(words).upper(), r[0], None))
    return [*items, (50, None, 1, None), (51, "?!", 1, None), (52, "a b", 1, None), (None, items[1][1], 1, None), items[1]]


def test_pairs_match_all_pairs(spark, documents, odd_documents):
    items = _items(odd_documents)
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id long, hash string")
    want = {
        (d[0], i[0], round(len(a & b) / len(b), 9))
        for d in odd_documents
        for i in items
        if (b := _shingles(i[1])) and len((a := _shingles(d[1])) & b) >= 0.8 * len(b)
    }
    assert len(want) > 20
    got = contained_items(documents, benchmark).collect()
    assert len(got) == len(want) and {(r[0], r[1], round(r[2], 9)) for r in got} == want
    clean = without_benchmark(documents, benchmark)
    assert clean.columns == documents.columns
    hit = {p[0] for p in want}
    assert sorted(map(repr, (r.doc_id for r in clean.collect()))) == sorted(repr(r[0]) for r in odd_documents if r[0] not in hit)


def test_short_items_are_found_inside_documents(spark):
    """Made-up texts: items of one to four words, one of them without spaces."""
    texts = ["One day the old river rose above its stone banks.", "he said: 今天天气很好。 and then he left", "river old", "the old", None]
    items = ["The old river", "今天天气很好", "old", "rose above its stone", "river the", "one day the old river rose"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {tuple(r) for r in contained_items(docs, benchmark).collect()}
    assert got == {(0, 0, 1.0), (1, 1, 1.0), (0, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0), (0, 3, 1.0), (0, 5, 1.0)}
    assert [r.doc_id for r in without_benchmark(docs, benchmark).collect()] == [4]


def test_empty_tables(documents, no_documents):
    none = no_documents.withColumnRenamed("doc_id", "item_id")
    assert contained_items(documents, none).collect() == []
    assert contained_items(no_documents, none).collect() == []
    assert without_benchmark(documents, none).count() == documents.count()
