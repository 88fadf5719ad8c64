"""Ordered scans per key that stay parallel when one key is huge.

Several steps read a sensor's readings in arrival order: the previous reading's
time (late tagging), the largest time so far (stream time) and the previous
meter value (meter differences). A plain window partitioned by sensor would
put a whole sensor into one task, and one sensor may hold a large share of all
rows. These scans run in two levels instead:

1. Rows are cut into blocks (for arrival order: the topic partition and a range
   of offsets). A window per block computes the in-block result, and a
   partial aggregation summarises each block in one row.
2. A window over the block summaries of each key, ordered by block, carries the
   result of all earlier blocks; it is joined back by block.

Both windows are bounded by the block size, and every operator is a built-in
Spark expression, so the work spreads over all tasks whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scan kinds.
PREVIOUS = "previous"  # last non-null eligible value strictly before the row
RUNNING_MAX = "running_max"  # largest eligible value up to and including the row
RUNNING_SUM = "running_sum"  # sum of eligible values up to and including the row
RUNNING_COUNT = "running_count"  # number of eligible rows up to and including the row

# Offsets per arrival block: a block holds at most this many rows of a sensor.
ARRIVAL_BLOCK_OFFSETS = 1 << 20


@dataclass(frozen=True)
class Scan:
    """One scan: write ``op`` over ``value`` (rows where ``where`` holds) to ``out``."""

    out: str
    op: str
    value: Column
    where: Column | None = None


def arrival_block(offset_col: str = "offset", width: int = ARRIVAL_BLOCK_OFFSETS) -> Column:
    """Block number of a record within its topic partition."""
    return F.floor(F.col(offset_col) / F.lit(width)).cast("long")


def blocked_scan(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    scans: Sequence[Scan],
    *,
    nullable_keys: bool = False,
) -> DataFrame:
    """Add the columns of ``scans`` to ``df``.

    ``keys`` name the groups, ``blocks`` columns cut each group into ordered
    blocks (their natural order is the scan order), and ``order`` orders rows
    inside a block. Rows must be unique in ``keys + blocks + order``.

    With non-null keys the carries join on the rows' existing partitioning,
    so the rows are shuffled once. ``nullable_keys`` makes null a key of its
    own, at the cost of a second shuffle.
    """
    part = [*keys, *blocks]
    within = Window.partitionBy(*part).orderBy(*order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_blocks = (
        Window.partitionBy(*keys).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    )
    # A single ordering column keeps the summaries in hash aggregation.
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)

    def src_name(s: Scan) -> str:
        return f"__src_{s.out}"

    def blk_name(s: Scan) -> str:
        return f"__blk_{s.out}"

    def carry_name(s: Scan) -> str:
        return f"__carry_{s.out}"

    def part_name(s: Scan) -> str:
        return f"__part_{s.out}"

    # ``df`` is read twice (block summaries and in-block windows); callers
    # pass a staged table or a cheap projection of one.
    sourced = df.select(
        "*",
        *[
            (F.when(s.where, s.value) if s.where is not None else s.value).alias(src_name(s))
            for s in scans
        ],
    )

    summaries = []
    carries = []
    for s in scans:
        src = F.col(src_name(s))
        blk = F.col(blk_name(s))
        if s.op == PREVIOUS:
            summaries.append(F.max_by(src, F.when(src.isNotNull(), position)).alias(blk_name(s)))
            carries.append(F.last(blk, ignorenulls=True).over(earlier_blocks).alias(carry_name(s)))
        elif s.op == RUNNING_MAX:
            summaries.append(F.max(src).alias(blk_name(s)))
            carries.append(F.max(blk).over(earlier_blocks).alias(carry_name(s)))
        elif s.op == RUNNING_SUM:
            summaries.append(F.sum(src).alias(blk_name(s)))
            carries.append(F.sum(blk).over(earlier_blocks).alias(carry_name(s)))
        elif s.op == RUNNING_COUNT:
            summaries.append(F.count(src).alias(blk_name(s)))
            carries.append(F.sum(blk).over(earlier_blocks).alias(carry_name(s)))
        else:
            raise ValueError(f"unknown scan {s.op!r}")

    carried = sourced.groupBy(*part).agg(*summaries).select(*part, *carries)

    # In-block results first: the window's shuffle and sort by block then
    # also serve the join with the carries, so the rows are shuffled once.
    partials = []
    for s in scans:
        src = F.col(src_name(s))
        if s.op == PREVIOUS:
            partial = F.last(src, ignorenulls=True).over(before)
        elif s.op == RUNNING_MAX:
            partial = F.max(src).over(upto)
        elif s.op == RUNNING_SUM:
            partial = F.sum(src).over(upto)
        else:
            partial = F.count(src).over(upto)
        partials.append(partial.alias(part_name(s)))

    windowed = sourced.select("*", *partials)
    if nullable_keys:
        joined = join_null_safe(windowed, carried, part, "left")
    else:
        joined = windowed.join(carried, part, "left")

    results = []
    for s in scans:
        partial = F.col(part_name(s))
        carry = F.col(carry_name(s))
        if s.op == PREVIOUS:
            value = F.coalesce(partial, carry)
        elif s.op == RUNNING_MAX:
            value = F.greatest(partial, carry)
        elif s.op == RUNNING_SUM:
            value = F.when(
                partial.isNotNull() | carry.isNotNull(),
                F.coalesce(partial, F.lit(0)) + F.coalesce(carry, F.lit(0)),
            )
        else:
            value = partial + F.coalesce(carry, F.lit(0))
        results.append(value.alias(s.out))

    helper = [c for s in scans for c in (src_name(s), part_name(s), carry_name(s))]
    return joined.select("*", *results).drop(*helper)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    renamed = right.select(
        *[F.col(c).alias(f"__right_{c}") for c in keys],
        *[c for c in right.columns if c not in keys],
    )
    condition = [left[c].eqNullSafe(renamed[f"__right_{c}"]) for c in keys]
    joined = left.join(renamed, condition, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in keys:
            joined = joined.withColumn(c, F.coalesce(left[c], F.col(f"__right_{c}")))
    return joined.drop(*[f"__right_{c}" for c in keys])
