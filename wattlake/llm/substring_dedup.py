"""Removal of word passages that an earlier document has already.

The passages are maximal exact repeats of ``window`` words or more. Reference blocks
are half as long and do not overlap, so each such repeat holds one whole block of the
other document, at some offset. Every rolling window of block length is looked up in
the index of blocks; around a hit, the full windows are compared, and neighbouring
windows that match extend the hit to the whole repeat. Windows are compared by 64-bit
hashes: equal hashes count as equal words, and the words are not compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.llm import exchange
from wattlake.llm.exchange import Batch
from wattlake.llm.hashing import distinct, least_of_each, window_hashes, word_bounds, word_hashes
from wattlake.llm.staging import staged, text_batches, text_bytes

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


class Words:
    """The words of a batch, and the document that each belongs to."""

    def __init__(self, batch: Batch) -> None:
        self.starts, self.ends = word_bounds(batch.data, batch.starts)
        self.codes = word_hashes(batch.data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, batch.starts)
        self.last = np.searchsorted(self.starts, batch.ends)
        self.doc = np.repeat(np.arange(len(batch.starts)), self.last - self.first)

    def windows(self, *lengths: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, position and hash of every run of words within one document."""
        found = []
        for length, hashes in zip(lengths, window_hashes(self.codes, *lengths), strict=True):
            at = np.flatnonzero(self.doc[: len(hashes)] == self.doc[length - 1 :])
            found.append((at, hashes[at]))
        return found


def _anchor_question(batch: Batch, window: int, n_buckets: int) -> pa.Table:
    words, block = Words(batch), (window + 1) // 2
    [(at, hashes)] = words.windows(block)
    doc = words.doc[at]
    # A document that repeats itself only passes this filter needlessly.
    every, repeated = distinct(hashes)
    anchors, _ = distinct(hashes[(at - words.first[doc]) % block == 0])
    return exchange.sent(batch.key, every, repeated, anchors, n_buckets)


def _candidates(batch: Batch, window: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Position and hash of the full windows that hold a block hit."""
    words, block = Words(batch), (window + 1) // 2
    (at, hashes), (starts, full) = words.windows(block, window)
    hits = np.zeros(len(words.codes) + 1, np.int64)
    hits[at[exchange.shared_places(batch, hashes)] + 1] = 1
    hits = np.cumsum(hits)
    near = hits[starts + window - block + 1] > hits[starts]
    return words, starts[near], full[near]


def _window_question(batch: Batch, window: int, n_buckets: int) -> pa.Table:
    words, at, hashes = _candidates(batch, window)
    first = at == least_of_each(hashes, at)
    return exchange.owned(batch, hashes[first], words.doc[at[first]], n_buckets)


def _without_repeats(batch: Batch, window: int, n_buckets: int) -> pa.Table:
    words, at, hashes = _candidates(batch, window)
    source = least_of_each(hashes, at)
    first = at[source == at]
    elsewhere = np.zeros(len(words.codes), bool)
    elsewhere[first] = exchange.later_places(batch, hashes[source == at], words.doc[first], n_buckets)
    order = batch.order[words.doc]
    again = (order[at] > order[source]) | elsewhere[source]
    covered = np.zeros(len(words.codes) + 1, np.int64)
    covered[at[again]] += 1
    covered[at[again] + window] -= 1
    removed = np.cumsum(covered[:-1]) > 0
    data, digests, counts = batch.data.tobytes(), [], []
    for a, b in zip(words.first, words.last, strict=True):
        gone = removed[a:b]
        text = data[words.starts[a] : words.ends[b - 1]] if b > a else b""
        kept = text.split()
        if gone.any():
            kept = [kept[i] for i in np.flatnonzero(~gone)]
        digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        counts.append(int(gone.sum()))
    return pa.table(
        {"doc_id": batch.doc_ids, "n_words": words.last - words.first, "n_removed": pa.array(counts, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
    )


def without_repeated_passages(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 13
) -> DataFrame:
    """Words removed from each document, and a digest of those kept, joined by one space.

    A word goes if it lies in a run of ``window`` words that also starts in a document
    with a smaller id; runs are judged on the input. Words end at ASCII white space. A
    null text has no words. Rows with equal ids are the same document as far as order
    goes, so they remove nothing from one another; a null id comes before all others.
    """
    total = text_bytes(docs, text)
    batches = text_batches(docs, doc_id, text, total)
    n_buckets = 1 + total // (6 * exchange.BUCKET_HASHES)
    asked = exchange.ask(batches, lambda b: _anchor_question(b, window, n_buckets), exchange.SENT)
    shared = staged(exchange.shared(asked, anchored=True), "shared-blocks")
    asked = exchange.ask(
        batches, lambda b: _window_question(b, window, n_buckets), exchange.OWNED, shared
    )
    later = staged(exchange.later(asked), "later-windows")
    return exchange.ask(batches, lambda b: _without_repeats(b, window, n_buckets), RESULT, shared.unionAll(later))
