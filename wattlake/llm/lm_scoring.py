"""How probable a language model finds each whole document, to tell prose from junk.

The model is trained here, on all documents that aren't held out. Counts of all their tokens
are exact; a recurrent network over the most frequent tokens (see ``recurrent``) adds what
the text so far says about the next one. A rarer token scores as "a rare one" in the network
times its share of the rare tokens' counts, so every token of every text has a probability.

1. Tasks pack documents into bundles: the distinct words, and a number for each token.
2. Bundles send their words to buckets, which sum the counts and send them back. A word
   travels once per bundle, however often it occurs.
3. The network learns in rounds. Each round takes its share of the bundles, every task
   trains a copy of the model on its own, and the mean of the copies starts the next round.
4. Bundles meet their words' counts, and all documents are scored, held out or not.

Text is lower-cased (A to Z only) and cut at ASCII white space; an end token follows each text.

Rules for odd input: a null text is an empty one and has the end token alone. Repeated rows
and rows without an id each get a row of their own. Without a document to learn from, all
tokens are unknown. An empty table gives an empty result. Columns other than the id and the
text are only read by the condition for held-out documents, whatever their names.
"""

from __future__ import annotations

import secrets
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattlake.llm.recurrent import CLASS_TOKENS, SCORING_LANES, GatedModel, Lanes, even_lanes
from wattlake.llm.staging import staged

#: Most frequent words that the network tells apart.
VOCABULARY = 2_048
#: Times that the copies of the model are brought together.
ROUNDS = 4
#: UTF-8 bytes of text in a bundle, and words that a bucket counts.
BUNDLE_BYTES = 8_000_000
BUCKET_WORDS = 1_000_000
#: Models that one task averages.
MODELS_AT_A_TIME = 32

#: No word holds white space, so this can stand for the end of a text.
END = b" "
#: The network's tokens for all rare words and for the end; the others follow by frequency.
RARE_TOKEN, END_TOKEN = 0, 1

_longs, _flags = pa.list_(pa.int64()), pa.list_(pa.bool_())
_counted = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))

#: ``codes`` number a bundle's tokens by their place in ``words``, which are in bucket order.
BUNDLE = pa.schema(
    {
        "bundle": pa.int64(),
        "doc_ids": _longs,
        "held_out": _flags,
        "sizes": pa.binary(),
        "codes": pa.binary(),
        "words": pa.binary(),
        "n_words": pa.int64(),
    }
)
QUESTION = pa.schema({"bucket": pa.int32(), "bundle": pa.int64(), "words": pa.binary(), "counts": pa.binary()})
#: A bucket's answer to each bundle, and one row without a bundle that sums up the bucket.
ANSWER = pa.schema(
    {
        "bundle": pa.int64(),
        "bucket": pa.int32(),
        "counts": pa.binary(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "top": _counted,
    }
)
MODEL = pa.schema({"copy": pa.int64(), "weights": pa.binary(), "n_tokens": pa.float64()})
SCORES = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


def _mapped(df: DataFrame, function, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(function, from_arrow_schema(schema))


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _bucket_order(words: list[bytes]) -> np.ndarray:
    """A number below 2**32 for each word; buckets are ranges of these."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _bundle(doc_ids: list, held_out: list, texts: list[bytes]) -> dict:
    tokens, sizes = [], []
    for text in texts:
        words = text.lower().split()
        tokens += words
        tokens.append(END)
        sizes.append(len(words) + 1)
    encoded = pa.array(tokens, pa.binary()).dictionary_encode()
    words = encoded.dictionary.to_pylist()
    order = np.argsort(_bucket_order(words), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return {
        "bundle": secrets.randbits(62),
        "doc_ids": doc_ids,
        "held_out": held_out,
        "sizes": np.array(sizes, np.int64).tobytes(),
        "codes": place[encoded.indices.to_numpy()].tobytes(),
        "words": b"\n".join([words[i] for i in order]),
        "n_words": len(words),
    }


def _bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut and number the texts of a task, ``BUNDLE_BYTES`` at a time."""
    rows: tuple[list, list, list] = ([], [], [])
    held = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for values, value in zip(rows, row, strict=True):
                values.append(value)
            held += len(row[2])
            if held >= BUNDLE_BYTES:
                yield _batch([_bundle(*rows)], BUNDLE)
                rows, held = ([], [], []), 0
    if rows[0]:
        yield _batch([_bundle(*rows)], BUNDLE)


class _Tokens:
    """A bundle's arrays."""

    def __init__(self, row: dict) -> None:
        self.held_out = np.array(row["held_out"], bool)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.codes = np.frombuffer(row["codes"], np.int32)
        self.words = row["words"].split(b"\n")

    def learned(self) -> np.ndarray:
        """Which tokens are in texts to learn from."""
        return np.repeat(~self.held_out, self.sizes)


def _questions(batches: Iterable[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            own = _Tokens(row)
            counts = np.bincount(own.codes[own.learned()], minlength=len(own.words))
            bucket = _bucket_order(own.words) * n_buckets >> 32
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=n_buckets))
            asked = [
                {
                    "bucket": int(bucket[a]),
                    "bundle": row["bundle"],
                    "words": b"\n".join(own.words[a:b]),
                    "counts": counts[a:b].astype(np.int64).tobytes(),
                }
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)
            ]
            yield _batch(asked, QUESTION)


def _answers(asked: pa.Table) -> pa.Table:
    """Add up a bucket's counts over all bundles."""
    rows = asked.to_pylist()
    words = pa.array([w for row in rows for w in row["words"].split(b"\n")], pa.binary()).dictionary_encode()
    codes = words.indices.to_numpy()
    counts = [np.frombuffer(row["counts"], np.int64) for row in rows]
    totals = np.zeros(len(words.dictionary), np.int64)
    np.add.at(totals, codes, np.concatenate(counts))
    ends = np.cumsum([len(c) for c in counts])[:-1]
    bucket = rows[0]["bucket"]
    answers = [
        {"bundle": row["bundle"], "bucket": bucket, "counts": totals[part].tobytes()}
        for row, part in zip(rows, np.split(codes, ends), strict=True)
    ]
    known = np.flatnonzero(totals)
    # All words as frequent as the last one count as top here, so that ties are settled for the whole.
    least = np.partition(totals, -VOCABULARY)[-VOCABULARY] if len(totals) > VOCABULARY else 1
    top = np.flatnonzero(totals >= max(1, least))
    top = top[np.argsort(-totals[top], kind="stable")]
    counted = [{"word": words.dictionary[int(i)].as_py(), "n": int(totals[i])} for i in top]
    answers.append(
        {"bucket": bucket, "n_tokens": int(totals.sum()), "n_known": len(known), "top": counted}
    )
    return pa.Table.from_pylist(answers, ANSWER)


class Vocabulary:
    """The network's tokens with their counts, and how many others there are."""

    def __init__(self, top: list[tuple[bytes, int]], n_texts: int, n_tokens: int, n_known: int) -> None:
        self.n_tokens, self.n_known = n_tokens, n_known
        self.tokens = {END: END_TOKEN} | {word: i for i, (word, _) in enumerate(top, 2)}
        self.rare_tokens = n_tokens - n_texts - sum(n for _, n in top)
        self.rare_known = n_known - (n_texts > 0) - len(top)
        self.counts = np.array([self.rare_tokens, n_texts, *(n for _, n in top)], np.float64)
        self.bounds = np.array([0, *range(1, len(self.counts), CLASS_TOKENS), len(self.counts)])

    def model(self, weights: bytes | None) -> GatedModel:
        known = None if weights is None else np.frombuffer(weights, np.float32)
        return GatedModel(self.counts, self.bounds, END_TOKEN, known)

    def numbered(self, words: list[bytes]) -> np.ndarray:
        return np.array([self.tokens.get(w, RARE_TOKEN) for w in words], np.int64)


def _trained(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, weights: bytes | None) -> Iterator[pa.RecordBatch]:
    """One copy of the model, trained on all of a task's bundles."""
    model, n_tokens = vocabulary.model(weights), 0
    for batch in batches:
        for row in batch.to_pylist():
            own = _Tokens(row)
            tokens = vocabulary.numbered(own.words)[own.codes[own.learned()]]
            if len(tokens):
                model.train(even_lanes(tokens))
            n_tokens += len(tokens)
    if n_tokens:
        yield _batch([{"copy": secrets.randbits(62), "weights": model.weights.tobytes(), "n_tokens": n_tokens}], MODEL)


def _mean_model(copies: pa.Table) -> pa.Table:
    """The mean of some copies, each weighing as much as the tokens it has seen."""
    total, n_tokens = 0.0, 0.0
    for row in copies.to_pylist():
        total = total + np.frombuffer(row["weights"], np.float32) * np.float64(row["n_tokens"])
        n_tokens += row["n_tokens"]
    mean = (total / n_tokens).astype(np.float32)
    return pa.Table.from_pylist([{"copy": row["copy"], "weights": mean.tobytes(), "n_tokens": n_tokens}], MODEL)


def _merged(copies: DataFrame, before: bytes | None) -> bytes | None:
    """The mean of all copies, a few at a time; only the last one comes to the driver."""
    n = copies.count()
    while n > 1:
        n = -(-n // MODELS_AT_A_TIME)
        groups = copies.groupBy(F.pmod("copy", F.lit(n)))
        copies = staged(groups.applyInArrow(_mean_model, from_arrow_schema(MODEL)), "model-mean")
        n = n if n == 1 else copies.count()
    last = copies.first()
    return before if last is None else bytes(last["weights"])


def _scores(bundle: pa.Table, answers: pa.Table, vocabulary: Vocabulary, weights: bytes | None) -> pa.Table:
    out = []
    for row in bundle.to_pylist():
        own = _Tokens(row)
        parts = answers.sort_by("bucket")["counts"].to_pylist()
        counts = np.concatenate([np.frombuffer(p, np.int64) for p in parts])
        tokens = vocabulary.numbered(own.words)
        base = np.log10((counts + 1) / (vocabulary.n_tokens + vocabulary.n_known + 1))
        # What a rare word's own share of the rare ones adds to the network's score.
        share = np.log10((counts + 1) / (vocabulary.rare_tokens + vocabulary.rare_known + 1))
        share[tokens != RARE_TOKEN] = 0
        starts = np.cumsum(own.sizes) - own.sizes

        def by_text(values: np.ndarray, starts=starts, codes=own.codes) -> np.ndarray:
            return np.add.reduceat(values[codes], starts)

        lanes = Lanes(tokens[own.codes], own.sizes, SCORING_LANES)
        natural = vocabulary.model(weights).log_probabilities(lanes)
        score = by_text(share)
        score[lanes.texts] += np.add.reduceat(natural, np.cumsum(lanes.sizes) - lanes.sizes) / np.log(10)
        columns = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": own.held_out,
            "n_tokens": own.sizes,
            "n_known": by_text((counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(starts), vocabulary.n_tokens),
            "base_score": by_text(base),
            "score": score,
        }
        out.append(pa.table(columns, schema=SCORES))
    return pa.concat_tables(out) if out else SCORES.empty_table()


def score_documents(docs: DataFrame, held_out: Column, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Base-10 log-probabilities of every whole text, from what the others than ``held_out`` show.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` with the end token, ``n_known`` tokens that
    occur in the texts learned from, their number ``train_tokens``, ``base_score`` by smoothed
    counts alone, and ``score`` by the model.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    bundles = staged(_mapped(texts, _bundles, BUNDLE), "token-bundles")
    learned = F.size(F.filter("held_out", lambda held: ~held))
    n_words, n_texts = bundles.agg(F.sum("n_words"), F.sum(learned)).first()
    n_buckets = 1 + (n_words or 0) // BUCKET_WORDS
    asked = _mapped(bundles, lambda batches: _questions(batches, n_buckets), QUESTION)
    answers = staged(asked.groupBy("bucket").applyInArrow(_answers, from_arrow_schema(ANSWER)), "word-counts")

    n_tokens, n_known = answers.agg(F.sum("n_tokens"), F.sum("n_known")).first()
    counted = answers.select(F.explode("top").alias("top")).select("top.*").where(F.col("word") != F.lit(END))
    top = counted.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    vocabulary = Vocabulary([(bytes(r.word), r.n) for r in top], n_texts or 0, n_tokens or 0, n_known or 0)

    weights = None
    for turn in range(ROUNDS):
        share = bundles.where(F.pmod("bundle", F.lit(ROUNDS)) == turn)

        def train(batches, weights=weights):
            return _trained(batches, vocabulary, weights)

        weights = _merged(staged(_mapped(share, train, MODEL), "model-copies"), weights)

    told = answers.where(F.col("bundle").isNotNull()).select("bundle", "bucket", "counts")
    return (
        bundles.groupBy("bundle")
        .cogroup(told.groupBy("bundle"))
        .applyInArrow(lambda bundle, counts: _scores(bundle, counts, vocabulary, weights), from_arrow_schema(SCORES))
    )
