"""Comparing all rows that share a key, whatever the size of a key's group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Deal each key's rows to pairs of blocks of about ``block_rows`` rows.

    Adds ``block``, ``low`` and ``high``. Rows of one (key, low, high) are compared
    together: all of them where low = high, else only those of different blocks.
    Any two rows of a key so meet exactly once, and a group of any size is
    compared in many tasks of bounded size.
    """
    large = (
        rows.groupBy(key)
        .count()
        .where(F.col("count") > block_rows)
        .select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("n_blocks"))
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn(
        "block", F.pmod(F.xxhash64(member), n_blocks).cast("int")
    )
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return dealt.select(
        *rows.columns,
        "block",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
