"""Near-duplicate vectors: spherical k-means cells, and cosine products within them.

A vector is placed in the ``NEAREST`` cells whose centres are most similar to it, not
only in its own. Two vectors within a few degrees of one another then share a cell even
where a border runs between them, and what is compared grows with n to the power 1.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.blocks import block_pairs
from wattlake.llm.components import component_labels
from wattlake.llm.staging import staged

NEAREST = 8
#: Vectors of each centre that the centres are fitted on.
SAMPLE_PER_CENTRE = 40
BLOCK_ROWS = 2_000


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Distinct vectors with a direction: ``node`` (smallest id), ``copies``, ``vector``."""
    v = F.col(embedding).cast("array<double>")
    found = vectors.select(F.col(vec_id).cast("long").alias("id"), v.alias("vector"), F.size(v).alias("length"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    found = found.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return (
        found.distinct()
        .groupBy("vector", "length")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length one, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(distinct: DataFrame, count: int, seed: int) -> np.ndarray:
    """About sqrt(count) directions, fitted on a sample spread over all vectors."""
    n_centres = math.isqrt(count)
    every = max(1, count // (n_centres * SAMPLE_PER_CENTRE))
    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(every)) == 0)
    sample = sample.select(array_to_vector("vector").alias("vector"))
    fit = KMeans(k=max(2, n_centres), maxIter=4, seed=seed, initSteps=1, distanceMeasure="cosine", featuresCol="vector")
    return _unit(np.array(fit.fit(sample).clusterCenters()))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), float)


def _in_cells(distinct: DataFrame, centres: np.ndarray) -> DataFrame:
    """A row for each vector and each of its nearest cells; ``cells`` lists them all."""
    nearest = min(NEAREST, len(centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch["vector"]))
            cells = np.sort(np.argpartition(-unit @ centres.T, nearest - 1)[:, :nearest]).astype(np.int32)
            columns = [batch["node"], batch["copies"], pa.array(list(cells)), pa.array([u.tobytes() for u in unit])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "cells", "unit"])

    placed = distinct.select("node", "copies", "vector").mapInArrow(
        place, "node long, copies long, cells array<int>, unit binary"
    )
    return placed.withColumn("cell", F.explode("cells"))


def _compare(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links of each vector in two blocks of a cell, and the smallest node they tie it to."""
    cell, same = table["cell"][0].as_py(), table["low"][0].as_py() == table["high"][0].as_py()
    node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
    unit = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(node), -1)
    cells = np.array(table["cells"].to_pylist())
    left = np.arange(len(node)) if same else np.flatnonzero(block == table["low"][0].as_py())
    right = left if same else np.flatnonzero(block != table["low"][0].as_py())
    linked = unit[left] @ unit[right].T >= min_cosine
    if same:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    # A pair counts in the first cell that both vectors are in.
    first = np.ones(len(a), bool)
    for part in np.array_split(np.arange(len(a)), 1 + len(a) // 100_000):
        x, y = cells[left[a[part]]], cells[right[b[part]]]
        common = (x[:, :, None] == y[:, None, :]).any(2)
        first[part] = x[np.arange(len(x)), common.argmax(1)] == cell
    links = np.zeros(len(node), np.int64)
    links += np.bincount(left[a[first]], copies[right[b[first]]], len(node)).astype(np.int64)
    if not same:
        links += np.bincount(right[b[first]], copies[left[a[first]]], len(node)).astype(np.int64)
    label, a, b = node.copy(), left[a], right[b]
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (label == before).all():
            break
    tied = (links > 0) | (label != node)
    return pa.table({"node": node[tied], "links": links[tied], "tied_to": label[tied]})


def near_duplicates(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    min_cosine: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every distinct row.

    ``n_links`` counts the other vectors at ``min_cosine`` or above, ``component_id`` is
    the smallest id that links reach, and one vector of each component is kept. Null and
    zero vectors, vectors with a null or non-finite component and rows without an id link
    with nothing; vectors of different lengths never link. Equal rows count once.
    ``min_cosine`` should be near one: cells find pairs a few degrees apart.
    """
    distinct = staged(_usable(vectors, vec_id, embedding), "vectors")
    found = None
    for length, count in distinct.groupBy("length").count().orderBy("length").collect():
        own = distinct.where(F.col("length") == length)
        centres = _centres(own, count, seed) if count > NEAREST else np.eye(1, length)
        cells = staged(_in_cells(own, centres), "vector-cells")
        pairs = (
            block_pairs(cells, "cell", "node", BLOCK_ROWS)
            .groupBy("cell", "low", "high")
            .applyInArrow(lambda t: _compare(t, min_cosine), "node long, links long, tied_to long")
        )
        found = pairs if found is None else found.unionAll(pairs)
    ids = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")).distinct()
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = staged(found, "vector-links")
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("tied_to").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(linked, "node", "left")
        .join(labels, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("label", "node").alias("label"),
        )
    )
    usable = F.col("vec_id").isNotNull()
    return (
        ids.join(known, "vector", "left")
        .select(
            "vec_id",
            F.when(usable, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
            F.when(usable, F.coalesce("label", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
