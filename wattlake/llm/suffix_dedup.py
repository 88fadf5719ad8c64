"""Removal of byte strings that occur earlier in the corpus, by hashes of suffixes.

Only the first ``length`` bytes of a suffix matter here, and their 64-bit hash stands for
them: equal hashes count as equal strings, and the bytes are not compared. A difference
cover keeps most suffixes out: whatever two places a repeated string has, at some offset
below the cover's period both places are cover positions, and the bytes from there on are
equal. So only suffixes near a cover position whose hash occurs twice can tie for
``length`` bytes. Their hashes are matched one bucket at a time, so that memory and disk
hold a bucket and never all suffixes.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.llm import exchange
from wattlake.llm.exchange import Batch
from wattlake.llm.hashing import BYTE_CODES, distinct, least_of_each, window_hashes
from wattlake.llm.staging import staged, text_batches, text_bytes

#: A perfect difference cover: each distance modulo the period occurs between two members.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
#: Buckets of suffixes that are matched one after the other.
PASSES = 3

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _cover(batch: Batch, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of what follows each cover position within its document.

    A cover works from any starting point, so positions count from the batch's start.
    """
    at = (np.arange(0, len(hashes), PERIOD)[:, None] + np.array(COVER)).ravel()
    at = at[: np.searchsorted(at, len(hashes))]
    at = at[at + length <= batch.ends[np.searchsorted(batch.ends, at, "right")]]
    return at, hashes[at]


def _cover_question(batch: Batch, length: int, n_buckets: int) -> pa.Table:
    size = length - PERIOD + 1
    _, hashes = _cover(batch, size, *window_hashes(BYTE_CODES[batch.data], size))
    every, repeated = distinct(hashes)
    return exchange.sent(batch.key, every, repeated, every[:0], n_buckets)


def _suffixes(batch: Batch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the suffixes that can tie for ``length`` bytes."""
    size = length - PERIOD + 1
    short, full = window_hashes(BYTE_CODES[batch.data], size, length)
    at, hashes = _cover(batch, size, short)
    tied = at[exchange.shared_places(batch, hashes)]
    # Counts are shifted by a period, so that none starts below zero.
    near = np.zeros(len(batch.data) + PERIOD + 1, np.int8)
    near[tied + 1] += 1
    near[tied + PERIOD + 1] -= 1
    possible = np.cumsum(near, dtype=np.int8)[PERIOD:-1] > 0
    for end in batch.ends:
        possible[max(0, end - length + 1) : end] = False
    at = np.flatnonzero(possible)
    return at, full[at]


def _turn(batch: Batch, at: np.ndarray, hashes: np.ndarray, turn: int) -> tuple:
    """Position, hash and document of the suffixes that a pass matches."""
    own = (hashes & np.uint64(0xFFFF)) % np.uint64(PASSES) == turn
    return at[own], hashes[own], np.searchsorted(batch.ends, at[own], "right")


def _suffix_question(batch: Batch, length: int, turn: int, n_buckets: int) -> pa.Table:
    at, hashes, _ = _turn(batch, *_suffixes(batch, length), turn)
    first = at == least_of_each(hashes, at)
    _, hashes, doc = _turn(batch, at[first], hashes[first], turn)
    return exchange.owned(batch, hashes, doc, n_buckets)


def _without_repeats(batch: Batch, length: int, n_buckets: int) -> pa.Table:
    at, hashes = _suffixes(batch, length)
    source = least_of_each(hashes, at)
    first, elsewhere = at == source, np.zeros(len(batch.data), bool)
    for turn in range(PASSES):
        own, sent, doc = _turn(batch, at[first], hashes[first], turn)
        elsewhere[own] = exchange.later_places(batch, sent, doc, n_buckets, turn)
    again = (at > source) | elsewhere[source]
    covered = np.zeros(len(batch.data) + 1, np.int32)
    covered[at[again]] += 1
    covered[at[again] + length] -= 1
    removed = np.cumsum(covered[:-1]) > 0
    rows = []
    for a, b in zip(batch.starts, batch.ends, strict=True):
        text, gone = batch.data[a:b], removed[a:b]
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        kept = text[~gone] if spans else text
        rows.append((b - a, int(gone.sum()), spans, hashlib.sha256(kept.tobytes()).hexdigest()))
    columns = list(zip(*rows, strict=True))
    return pa.table(
        [batch.doc_ids, *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    )


def without_repeated_strings(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100
) -> DataFrame:
    """Bytes and runs removed from each document, and a digest of the bytes kept.

    A UTF-8 byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller id, or before it in the same document.
    Strings may overlap and are judged on the input. A null text is empty. Rows with
    equal ids count as one after the other, by text; a null id comes before all others.
    ``length`` must be larger than the cover's period of 57.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be larger than {PERIOD}")
    total = text_bytes(docs, text)
    batches = text_batches(docs, doc_id, text, total)
    n_buckets = 1 + total // (6 * exchange.BUCKET_HASHES)
    asked = exchange.ask(batches, lambda b: _cover_question(b, length, n_buckets), exchange.SENT)
    answers = [staged(exchange.shared(asked, anchored=False), "cover-ranks")]
    for turn in range(PASSES):
        asked = exchange.ask(
            batches,
            lambda b, turn=turn: _suffix_question(b, length, turn, n_buckets),
            exchange.OWNED,
            answers[0],
        )
        answers.append(staged(exchange.later(asked, turn), "later-suffixes"))
    return exchange.ask(
        batches, lambda b: _without_repeats(b, length, n_buckets), RESULT, reduce(DataFrame.unionAll, answers)
    )
