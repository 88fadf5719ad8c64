"""Finding out which hashes of a text batch also occur in other batches.

Every batch sends each of its hashes once, packed by bucket, so a passage that
millions of documents share costs a bucket one number per batch. The bucket sends
back only what the question is true for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.llm.hashing import distinct, least_of_each

#: Hashes that one bucket holds.
BUCKET_HASHES = 2_000_000

SENT = "bucket long, batch long, hashes binary, repeated binary, anchors binary"
OWNED = "bucket long, batch long, hashes binary, owners binary, counts binary"
#: ``turn`` and ``bucket`` say which question was answered, with hashes or bits.
ANSWER = "batch long, turn int, bucket long, found binary"
#: The turn of answers by ``shared``; those by ``later`` count from 0.
SHARED = -1


def _low(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so sorted hashes split into slices."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def _slices(bucket: np.ndarray) -> list[tuple[int, slice]]:
    """The slice of each bucket that occurs, in sorted bucket numbers."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Batch:
    """The documents of a batch by id, as one run of bytes, and what buckets answered."""

    def __init__(self, docs: pa.Table, answers: pa.Table | None = None) -> None:
        # An unnamed document counts as earlier than all others.
        order = docs["doc_id"].fill_null(int(np.iinfo(np.int64).min))
        docs = docs.append_column("order", order)
        docs = docs.sort_by([("order", "ascending"), ("text", "ascending")])
        texts = docs["text"].to_pylist()
        self.key = docs["batch"][0].as_py() if len(docs) else 0
        self.doc_ids = docs["doc_id"]
        self.order = docs["order"].to_numpy()
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - np.array([len(t) for t in texts], np.int64)
        self.later: dict[tuple[int, int], bytes] = {}
        named = [np.empty(0, np.uint32)]
        for row in answers.to_pylist() if answers is not None else ():
            if row["turn"] == SHARED:
                named.append(np.frombuffer(row["found"], np.uint32))
            else:
                self.later[row["turn"], row["bucket"]] = row["found"]
        self.shared, _ = distinct(np.concatenate(named))


def sent(batch: int, hashes: np.ndarray, repeated: np.ndarray, anchors: np.ndarray, n_buckets: int) -> pa.Table:
    """A batch's question to ``shared``: sorted distinct hashes, those it repeats, and anchors.

    32 bits of each hash travel. The bucket adds the others, and as buckets grow in
    number with the input, chance matches stay as rare at any size.
    """
    rows: dict[int, list] = {}
    for i, h in enumerate((hashes, repeated, anchors)):
        low = _low(h)
        for bucket, part in _slices(_bucket(h, n_buckets)):
            rows.setdefault(bucket, [b"", b"", b""])[i] = low[part].tobytes()
    columns = list(zip(*rows.values(), strict=True)) or [[], [], []]
    return pa.table(
        [pa.array(rows.keys(), pa.int64()), pa.array([batch] * len(rows), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
        names=["bucket", "batch", "hashes", "repeated", "anchors"],
    )


def _arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in column.to_pylist()]


def _answer(questions: pa.Table, turn: int, parts: list[np.ndarray]) -> pa.Table:
    """A row for each question that has an answer."""
    rows = questions.select(["batch", "bucket"]).append_column("found", [[p.tobytes() for p in parts]])
    rows = rows.append_column("turn", pa.array([turn] * len(parts), pa.int32()))
    return rows.filter([len(p) > 0 for p in parts]).select(["batch", "turn", "bucket", "found"])


def shared(questions: DataFrame, anchored: bool) -> DataFrame:
    """For each batch its hashes that occur twice or more in the whole input.

    If ``anchored``, only those that are an anchor somewhere.
    """

    def of_bucket(table: pa.Table) -> pa.Table:
        sets = _arrays(table["hashes"], np.uint32)
        _, again = distinct(np.concatenate(sets))
        again, _ = distinct(np.concatenate([again, *_arrays(table["repeated"], np.uint32)]))
        if anchored:
            anchors, _ = distinct(np.concatenate(_arrays(table["anchors"], np.uint32)))
            again = again[member(again, anchors)]
        return _answer(table, SHARED, [s[member(s, again)] for s in sets])

    return questions.groupBy("bucket").applyInArrow(of_bucket, ANSWER)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def shared_places(batch: Batch, hashes: np.ndarray) -> np.ndarray:
    """Which of a batch's hashes ``shared`` has named."""
    return member(_low(hashes), batch.shared)


def _dealt(batch: Batch, hashes: np.ndarray, doc: np.ndarray, n_buckets: int) -> tuple[np.ndarray, list]:
    """The order in which hashes are sent, by bucket and document, and each bucket's slice."""
    bucket = _bucket(hashes, n_buckets)
    order = np.argsort(bucket * len(batch.order) + doc, kind="stable")
    return order, _slices(bucket[order])


def owned(batch: Batch, hashes: np.ndarray, doc: np.ndarray, n_buckets: int) -> pa.Table:
    """A batch's question to ``later``: distinct hashes with the first document that has each."""
    order, slices = _dealt(batch, hashes, doc, n_buckets)
    hashes, doc, rows = hashes[order], doc[order], []
    for number, part in slices:
        cuts = np.flatnonzero(np.diff(doc[part], prepend=-1))
        counts = np.diff(cuts, append=part.stop - part.start)
        packed = (hashes[part], batch.order[doc[part][cuts]], counts.astype(np.uint32))
        rows.append((number, batch.key, *(x.tobytes() for x in packed)))
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        names=["bucket", "batch", "hashes", "owners", "counts"],
    )


def later(questions: DataFrame, turn: int = 0) -> DataFrame:
    """For each question a bit per hash: a document with a smaller id has it in another batch."""

    def of_bucket(table: pa.Table) -> pa.Table:
        sets = _arrays(table["hashes"], np.uint64)
        counts = _arrays(table["counts"], np.uint32)
        owners = [np.repeat(o, n) for o, n in zip(_arrays(table["owners"], np.int64), counts, strict=True)]
        owners = np.concatenate(owners)
        behind = owners > least_of_each(np.concatenate(sets), owners)
        parts = np.split(behind, np.cumsum([len(s) for s in sets])[:-1])
        return _answer(table, turn, [np.packbits(p) if p.any() else p[:0] for p in parts])

    return questions.groupBy("bucket").applyInArrow(of_bucket, ANSWER)


def later_places(batch: Batch, hashes: np.ndarray, doc: np.ndarray, n_buckets: int, turn: int = 0) -> np.ndarray:
    """Which of the hashes that a batch sent with ``owned`` have an earlier document elsewhere."""
    order, slices = _dealt(batch, hashes, doc, n_buckets)
    found = np.zeros(len(hashes), bool)
    for number, part in slices:
        if bits := batch.later.get((turn, number)):
            size = part.stop - part.start
            found[order[part]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
    return found


def ask(batches: DataFrame, question: Callable[[Batch], pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
    """Put a function to every batch of documents, together with its answers so far."""
    if answers is None:
        return batches.groupBy("batch").applyInArrow(lambda docs: question(Batch(docs)), schema)
    return (
        batches.groupBy("batch")
        .cogroup(answers.groupBy("batch"))
        .applyInArrow(lambda docs, own: question(Batch(docs, own)), schema)
    )
