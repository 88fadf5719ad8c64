"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.staging import staged


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for each node that isn't smallest.

    ``links`` has the long columns ``a`` and ``b``. Each turn ties a node's larger
    neighbours, then its smaller ones, to the smallest node it knows, until every
    component is a star. No task ever holds a component's links, and turns grow
    with the logarithm of a component's width.
    """
    links = staged(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high > low")
        .distinct(),
        "links",
    )
    seen = _fingerprint(links)
    while seen[0]:
        sides = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionAll(
            links.select("low", "high")
        )
        lowest = sides.groupBy("node").agg(F.least("node", F.min("near")).alias("lowest"))
        outer = (
            sides.join(lowest, "node")
            .where("near > node")
            .select(F.col("near").alias("high"), F.col("lowest").alias("low"))
            .distinct()
        )
        least = outer.groupBy("high").agg(F.min("low").alias("least"))
        inner = outer.join(least, "high").select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")
        )
        links = staged(inner.where("high > low").distinct(), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("label"))
