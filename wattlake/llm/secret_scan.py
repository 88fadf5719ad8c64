"""Secrets in texts, and how many owners each candidate is seen with.

An example key from a manual is copied by many; a live one stays with its owner. The
scan finds fixed patterns, and other strings that look random. Hashes of all of them are
counted by owner over the whole corpus: what few owners have is live. Random looking
strings are only reported if live, fixed patterns always, with the verdict.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.staging import free_name, staged
from wattlake.llm.workers import text_slices

#: Kind, pattern, group to measure and its least length, in the order of the report.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
RANDOM = "random"
#: A string of 20 characters or more with a digit and letters of both cases.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])[^A-Z]*[A-Z]")

FOUND = "array<struct<kind: string, start: int, end: int, secret: long>>"


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, hash of the value) by start, then kind as listed; code points."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(KINDS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), rank, kind, m.end(), m[group]))
    fixed = sorted((start, end) for start, _, _, end, _ in found)
    # Both lists are in order: the furthest end of the spans that begin before a match does.
    n, reach = 0, 0
    for m in _LONG.finditer(text):
        while n < len(fixed) and fixed[n][0] < m.end():
            reach = max(reach, fixed[n][1])
            n += 1
        if reach <= m.start() and _MIXED.match(m[0]):
            found.append((m.start(), len(KINDS), RANDOM, m.end(), m[0]))
    return [
        (kind, start, end, xxhash.xxh64_intdigest(value.encode()) - (1 << 63))
        for start, _, kind, end, value in sorted(found)
    ]


def _scanned(docs: DataFrame, doc_id: str, text: str, owner: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int64())]))
        for batch in text_slices(batches, 2):
            found = [
                [dict(zip(("kind", "start", "end", "secret"), s, strict=True)) for s in find_secrets(t.as_py() or "")]
                for t in batch.column(2)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, kind)], ["doc_id", "owner", "found"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner"), text)
    return rows.mapInArrow(scan, f"doc_id long, owner string, found {FOUND}")


def scan_secrets(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    most_owners: int = 2,
) -> DataFrame:
    """``doc_id`` and ``found`` (kind, start, end, secret, owners, copies, live) for every row.

    ``owners`` counts the distinct owners that a value is seen with in the corpus (a
    null owner is one more), ``copies`` its documents. A value with more than
    ``most_owners`` owners is a copied example, any other is ``live``. Copied strings that
    only look random are left out; fixed patterns always stay. A null text has no secrets.
    Repeated rows stay as they are.
    """
    scanned = staged(_scanned(docs, doc_id, text, owner), "secrets")
    values = scanned.select("doc_id", "owner", F.explode("found.secret").alias("secret"))
    by_owner = values.distinct().groupBy("secret", "owner").agg(F.count("*").alias("copies"))
    spread = by_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("copies").alias("copies"))
    spread_in = (
        values.select("doc_id", "secret").distinct().join(spread, "secret").groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("secret", F.struct("owners", "copies")))).alias("spread"))
    )
    joined = scanned.alias("s").join(spread_in.alias("v"), F.col("s.doc_id").eqNullSafe(F.col("v.doc_id")), "left")
    counted = F.transform(
        "found",
        lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["secret"].alias("secret"),
            F.col("spread")[s["secret"]]["owners"].alias("owners"), F.col("spread")[s["secret"]]["copies"].alias("copies"),
            (F.col("spread")[s["secret"]]["owners"] <= most_owners).alias("live"),
        ),
    )
    kept = F.filter(counted, lambda s: (s["kind"] != RANDOM) | s["live"])
    return joined.select("s.doc_id", kept.alias("found"))


def _redacted(text: str | None, secrets: dict[int, bool]) -> str | None:
    """The text with each reported span replaced by its kind in brackets, and whether it is copied."""
    if not secrets or text is None:
        return text
    parts, at = [], 0
    for kind, start, end, secret in find_secrets(text):
        if secret in secrets and end > at:
            mark = f"[{kind}]" if secrets[secret] else f"[copied {kind}]"
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def redact_secrets(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", owner: str = "source", most_owners: int = 2
) -> DataFrame:
    """``docs`` with what ``scan_secrets`` reports blotted out of the text.

    Copied examples are marked as such. They go too, since a leaked credential may also
    have been copied. Rows are told apart by id and text, so an id may be null or repeated.
    """
    key, reported = free_name(docs, "text_key"), free_name(docs, "secrets")
    keyed = docs.withColumn(key, F.xxhash64(doc_id, text))
    found = scan_secrets(keyed, doc_id=key, text=text, owner=owner, most_owners=most_owners)
    secrets = (
        found.where(F.size("found") > 0)
        .select(F.col("doc_id").alias(key), F.explode("found").alias("s"))
        .groupBy(key)
        .agg(F.collect_set(F.struct("s.secret", "s.live")).alias(reported))
    )
    position, schema = docs.columns.index(text), docs.schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, position):
            own = [{s["secret"]: s["live"] for s in found or ()} for found in batch.column(batch.num_columns - 1).to_pylist()]
            texts = [_redacted(t, s) for t, s in zip(batch.column(position).to_pylist(), own, strict=True)]
            columns = batch.columns[:-1]
            columns[position] = pa.array(texts, columns[position].type)
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return keyed.join(secrets, key, "left").select(*docs.columns, reported).mapInArrow(redact, schema)
