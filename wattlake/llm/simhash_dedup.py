"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from the ring form of the pigeonhole principle. A fingerprint is a
ring of four 16-bit segments. If two differ in at most three bits, then from some
segment on, every chain of 1, 2, 3 and 4 segments differs in at most 3/4 of a bit
per segment: in 0, 1, 2 and 3 bits. The first segment is therefore equal, and so is
one half of the second; those 24 bits are the key under which fingerprints meet.
The chain check then prunes what met by chance before the whole distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.blocks import block_pairs
from wattlake.llm.components import component_labels
from wattlake.llm.staging import staged

SEGMENTS, SEGMENT_BITS, HALF_BITS = 4, 16, 8
HASH_SEED = 42
#: Fingerprints that one comparison holds, and rows of one Python call.
BLOCK_ROWS, TASK_ROWS = 4_000, 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the hashes of all shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - n + 1
    )
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(8192, len(hashes), 8192)):
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array(
                [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"]
            )

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary"))
    return texts.mapInArrow(of_batches, "doc_id long, bits long")


def _keyed(distinct: DataFrame) -> DataFrame:
    """A row for each chain start and half of the next segment."""

    def segment(i: int):
        return F.shiftrightunsigned("bits", SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND(0xFFFF)

    keys = [
        F.lit(2 * i + half) * (1 << 24)
        + segment(i) * (1 << HALF_BITS)
        + F.shiftright(segment(i + 1), HALF_BITS * half).bitwiseAND(0xFF)
        for i in range(SEGMENTS)
        for half in range(2)
    ]
    return distinct.select("bits", F.explode(F.array(*keys)).alias("key"))


def _within(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs keep every chain's budget from their start, the whole ring included."""
    apart, found, total = a ^ b, np.ones(len(a), bool), np.zeros(len(a), np.int64)
    for length in range(1, SEGMENTS + 1):
        shift = (SEGMENT_BITS * ((start + length - 1) % SEGMENTS)).astype(np.uint64)
        total += np.bitwise_count((apart >> shift) & np.uint64(0xFFFF))
        found &= total * SEGMENTS <= length * max_bits
    return found


def _links(table: pa.Table, max_bits: int) -> pa.Table:
    """Links between the fingerprints of each key in the table.

    Each is linked with the first later one it matches, one step further along its
    key at a time; a fingerprint that is tied to the run already is not compared
    again, so a dense group yields a tree of links, not all its pairs.
    """
    key, low, high, block = (table[c].to_numpy() for c in ("key", "low", "high", "block"))
    bits = table["bits"].to_numpy().view(np.uint64)
    order = np.lexsort((bits, high, low, key))
    key, low, high, block, bits = (x[order] for x in (key, low, high, block, bits))
    group = np.cumsum(
        np.r_[True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]
    )
    start, root = key >> 25, np.arange(len(key))
    left, right, at, step = [], [], np.arange(len(key)), 1
    while True:
        at = at[at < len(key) - step]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        to = at + step
        open_ = (root[at] != root[to]) & ((low[at] == high[at]) | (block[at] != block[to]))
        a, b = at[open_], to[open_]
        hit = _within(bits[a], bits[b], start[a], max_bits)
        a, b = a[hit], b[hit]
        left.append(bits[a])
        right.append(bits[b])
        # Only ever joined with what is linked to it, so equal roots mean linked.
        root[b] = root[a]
        step += 1
    none = np.empty(0, np.uint64)
    return pa.table(
        {n: np.concatenate([none, *x]).view(np.int64) for n, x in (("a", left), ("b", right))}
    )


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    A-Z are lower-cased, words end at ASCII white space, and shingles count as often
    as they occur. A shorter text is one shingle; null, empty and blank texts have
    fingerprint zero and link like any other. ``component_id`` is the smallest id
    that links of at most ``max_bits`` (up to 3) differing bits reach; rows without an id are
    compared too, but never name a component. Repeated rows stay as they are.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - 1}")
    prints = staged(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    n_tasks = 1 + 8 * prints.count() // TASK_ROWS
    task = F.pmod(F.xxhash64("key", "low", "high"), F.lit(n_tasks))
    links = (
        block_pairs(_keyed(distinct), "key", "bits", BLOCK_ROWS)
        .groupBy(task.alias("task"))
        .applyInArrow(lambda t: _links(t, max_bits), "a long, b long")
    )
    labels = component_labels(links)
    labelled = distinct.join(labels.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("label", "bits").alias("label")
    )
    named = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return (
        prints.join(labelled.join(named, "label").select("bits", "component_id"), "bits")
        .select(
            "doc_id",
            F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
            "component_id",
        )
    )
