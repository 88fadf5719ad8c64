"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors become whole numbers, so scores are exact. A component of thousands of candidates
is packed into one wide integer, a field for each candidate. Multiplying it by an anchor's
component multiplies all fields at once, and the sum over components holds every candidate's
score. Components are shifted to be positive first, so that no field borrows from the next;
the shifts are taken out of the scores again.

Anchors and candidates are dealt to blocks, and each pair of blocks is scored as one task.
A first pass finds each anchor's positives among its own label, a second one the negatives
for each positive among the other labels. Every block passes on only its best few rows per
question, so groups stay small whatever a label's share of the rows.

Rules for odd input: rows take no part if their id, label or vector is null, a component is
null or not finite, or a component is so large that a score might not fit a long integer.
Of rows with one id, the one with the smallest label and vector counts. Vectors are only
compared with those of the same length. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.staging import staged

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Rows of a block of anchors, and of a block of candidates.
ANCHOR_ROWS = 2_048
CANDIDATE_ROWS = 16_384

#: Scores held at a time, so that a task's memory doesn't follow the blocks' sizes.
SCORES_AT_A_TIME = 2_000_000

FOUND = "anchor_id long, question long, id long, score long"


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` as whole numbers, for rows that can be scored."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    size = F.size(vector)
    # Sums of this many products, times a hundred, still fit a long integer.
    largest = F.sqrt(F.lit(2.0**63 / 200) / size)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < largest - 1))
    typed = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & (size > 0) & usable).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), scaled.alias("vector")
    )
    first = F.min(F.struct("label", "vector")).alias("first")
    return typed.groupBy("id").agg(first).select("id", "first.*", F.size("first.vector").alias("dims"))


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64, copy=False).reshape(-1, dims)


class PackedVectors:
    """Candidates' components, one wide integer for each dimension."""

    def __init__(self, vectors: np.ndarray, largest_anchor: int) -> None:
        self.n, self.dims = vectors.shape
        self.shift = -int(vectors.min())
        self.sums = vectors.sum(axis=1)
        positive = vectors + self.shift
        most = self.dims * max(1, int(positive.max())) * max(1, largest_anchor)
        words = -(-most.bit_length() // 32)
        fields = np.zeros((self.dims, self.n, words), "<u4")
        fields[:, :, 0] = positive.T
        self.words = words
        self.packed = [int.from_bytes(component.tobytes(), "little") for component in fields]

    def scores(self, anchor: list[int], anchor_shift: int) -> np.ndarray:
        """Every candidate's inner product with an anchor whose components were shifted."""
        total = sum(map(int.__mul__, self.packed, anchor))
        fields = np.frombuffer(total.to_bytes(self.n * self.words * 4, "little"), "<u4").reshape(self.n, -1)
        # A score fits 64 bits, so the fields' low 64 bits are enough, whatever carries lie above.
        raw = fields[:, 0].astype(np.uint64)
        if self.words > 1:
            raw |= fields[:, 1].astype(np.uint64) << np.uint64(32)
        own = self.sums.astype(np.uint64) * np.uint64(anchor_shift % 2**64)
        return (raw - own - np.uint64(self.shift * sum(anchor) % 2**64)).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The best allowed column of every row, then the next, up to ``n``; the first of equal ones."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        found = rows[scores[rows, at] > lowest]
        if not len(found):
            return
        yield found, at[found]
        scores[rows, at] = lowest


def _scored(questions: pa.Table, rows: pa.Table, n: int) -> pa.Table:
    """The ``n`` best rows of a block for each question about an anchor."""
    out = []
    if len(questions) and len(rows):
        dims = rows["dims"][0].as_py()
        questions, rows = questions.sort_by("anchor_id"), rows.sort_by("id")
        anchor, about = questions["anchor_id"].to_numpy(), questions["question"].to_numpy()
        low, high = questions["low"].to_numpy(), questions["high"].to_numpy()
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"], dims)
        other = questions["other_than"].to_numpy(zero_copy_only=False)
        labels = rows["label"].to_numpy(zero_copy_only=False)
        # An anchor's questions follow each other and share its scores.
        new = np.diff(anchor, prepend=anchor[0] - 1) != 0
        which = np.cumsum(new) - 1
        anchors = _matrix(questions["vector"].take(pa.array(np.flatnonzero(new))), dims)
        shift = -int(anchors.min())
        anchors = anchors + shift
        packed = PackedVectors(vectors, int(anchors.max()))
        step = max(1, SCORES_AT_A_TIME // len(rows))
        for at in range(0, len(questions), step):
            part = slice(at, at + step)
            used, slot = np.unique(which[part], return_inverse=True)
            scores = np.stack([packed.scores(anchors[i].tolist(), shift) for i in used])[slot]
            allowed = (scores >= low[part, None]) & (scores <= high[part, None])
            allowed &= (ids != anchor[part, None]) & (labels != other[part, None])
            for found, column in _best(scores, allowed, n):
                of = at + found
                out.append((anchor[of], about[of], ids[column], scores[found, column]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, np.int64)] * 4
    return pa.table(columns, names=["anchor_id", "question", "id", "score"])


def _search(questions: DataFrame, rows: DataFrame, n: int, same: list[str], blocks: tuple[int, int]) -> DataFrame:
    """The ``n`` best rows for each question: highest score first, then smallest id.

    Only rows that are like the anchor in the columns ``same`` are compared with it.
    """
    anchor_blocks, row_blocks = (F.lit(b) for b in blocks)

    def dealt(df: DataFrame, key: str, own: str, n_own: Column, other: str, n_other: Column) -> DataFrame:
        # The same type on both sides, or equal keys would go to different partitions.
        block = F.pmod(F.xxhash64(key), n_own).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), n_other - 1)))

    key = [*same, "anchor_block", "row_block"]
    asked = dealt(questions, "anchor_id", "anchor_block", anchor_blocks, "row_block", row_blocks)
    given = dealt(rows, "id", "row_block", row_blocks, "anchor_block", anchor_blocks)
    found = (
        asked.groupBy(*key)
        .cogroup(given.groupBy(*key))
        .applyInArrow(lambda a, b: _scored(a, b, n), FOUND)
    )
    order = Window.partitionBy("anchor_id", "question").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = SCALE,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each of an anchor's best ``positives``.

    ``anchors`` is a condition on the column ``id`` that chooses the anchors. A negative scores at most
    as high as its positive, and at least ``least_percent`` percent of it. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    vectors = staged(whole_vectors(rows, vec_id, vector, label, scale), "whole-vectors")
    # Columns of their own, as anchors and rows meet again in one task.
    chosen = vectors.where(anchors).select(
        F.col("id").alias("anchor_id"), *[F.col(c).alias(c) for c in ("label", "vector", "dims")]
    )
    counts = vectors.agg(F.count(F.lit(1)), F.count_if(anchors)).first()
    blocks = (1 + counts[1] // ANCHOR_ROWS, 1 + counts[0] // CANDIDATE_ROWS)
    any_score = (F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    about = (F.lit(0).cast("long").alias("question"), F.lit(None).cast("string").alias("other_than"))
    best = _search(chosen.select("*", *about, *any_score), vectors, positives, ["dims", "label"], blocks)
    best = staged(best.select("anchor_id", F.col("id").alias("question"), F.col("score").alias("high")), "positives")
    # The least whole number whose hundredfold reaches the positive's share.
    low = F.expr(f"(high * {least_percent} + pmod(-high * {least_percent}, 100L)) div 100L")
    asked = chosen.join(best.withColumn("low", low), "anchor_id").withColumn("other_than", F.col("label"))
    found = _search(asked, vectors, negatives, ["dims"], blocks)
    return found.join(best, ["anchor_id", "question"]).select(
        "anchor_id",
        F.col("question").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
