"""Benchmark items that occur inside training documents.

Containment, not similarity, is what matters: a short item can lie whole in a long
document. Items are partitioned by size, and each partition has a MinHash signature of
its own length: the smallest shingle hashes of an item, one more than an item of that
size may miss. A document that contains enough of the item has at least one of them, so
no match is lost. Candidates are then verified on the shingles themselves. An item of
fewer words than a shingle is looked up among the documents' runs of just as many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.staging import free_name, staged

SHINGLE_WORDS = 5


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, n: int) -> Column:
    """Every run of n words; fewer words are one shingle, and none have none."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - n + 1))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")))


def _runs(words: Column, sizes: list[int]) -> Column:
    """The shingles of each size, together."""
    return F.concat(*(_shingles(words, n) for n in sizes))


def _signatures(items: DataFrame, min_containment: float) -> DataFrame:
    """``hash`` and ``item_id``: the smallest hashes of each item, by its size partition."""
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    largest = F.pow(2, F.ceil(F.log2(F.size("shingles"))))
    may_miss = F.floor(largest * (1 - min_containment) + 1e-9).cast("int")
    return items.select("item_id", F.explode(F.slice(hashes, 1, may_miss + 1)).alias("hash")).distinct()


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 0.8,
) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``containment``, the share of the item's shingles.

    Case and punctuation don't count. An item of fewer words than a shingle must occur
    whole; texts without words match nothing. A repeated id is one document or item, whose
    best text counts. A null id is reported as null.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words"))
    items = items.select("item_id", F.array_distinct(_shingles(F.col("words"), shingle_words)).alias("shingles"))
    items = staged(items.where(F.size("shingles") > 0).distinct(), "benchmark-items")
    # Of a short item, the only shingle is all of its words.
    n_words = F.size(F.split(F.col("shingles")[0], " ")).alias("n_words")
    short = items.select(n_words).where(F.col("n_words") < shingle_words).distinct().collect()
    sizes = [shingle_words, *sorted(r.n_words for r in short)]
    signatures = staged(_signatures(items, min_containment), "benchmark-signatures")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    words = texts.select("doc_id", _words("text").alias("words"))
    hashes = F.transform(_runs(F.col("words"), sizes), lambda s: F.xxhash64(s))
    candidates = staged(
        words.select("doc_id", F.explode(hashes).alias("hash"))
        .join(signatures, "hash")
        .select("doc_id", "item_id")
        .distinct(),
        "benchmark-candidates",
    )
    named = texts.alias("d").join(candidates.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    # The words are a column of their own, or each shingle would split the text again.
    named = named.select("d.doc_id", "c.item_id", _words("d.text").alias("words"))
    own = F.array_distinct(_runs(F.col("words"), sizes))
    pairs = named.select("doc_id", "item_id", own.alias("own"))
    pairs = pairs.alias("p").join(items.alias("i"), F.col("p.item_id").eqNullSafe(F.col("i.item_id")))
    shared = F.size(F.array_intersect("i.shingles", "p.own")) / F.size("i.shingles")
    return (
        pairs.select("p.doc_id", "i.item_id", shared.alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") >= min_containment)
    )


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """The documents that contain no benchmark item, as they are.

    Rows are told apart by id and text, so an id may be null or repeated.
    """
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.struct(F.col(doc_id), F.xxhash64(text)))
    hits = contained_items(keyed, benchmark, doc_id=key, text=text, **options).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(hits, key, "left_anti").select(*docs.columns)
