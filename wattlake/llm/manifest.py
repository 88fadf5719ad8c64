"""A dataset manifest: proofs that a document belongs to a published dataset.

Every document is a leaf, the digest of its fields. Within a group (a language), leaves
ascend by document id, and every two consecutive nodes become the digest of both until one
is left, the group's subroot. The subroots make up the root in the same way. Whoever knows
the root can check a document with its proof alone, the siblings on its way up.

The tree is built in blocks of 1,024 leaves. The binary digits of a leaf's rank are columns:
grouping by all but the lowest digit nests two nodes in their parent, and so on up to the
block. The blocks' digests are the leaves of the next, much smaller tree. On the way down,
each block gets the path above it and unfolds into its leaves, so no row ever holds more
than a block.

Rules for odd input: a null field has a leaf like any other, and a null group comes first.
Repeated rows are leaves of their own. Rows without an id come before the others. An empty
table has an empty manifest. Only the named columns are read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.staging import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels of the tree in one block: a block has up to 2 to this power leaves.
BLOCK_LEVELS = 10

#: The group of the tree over all subroots.
WHOLE = ""

PATH = "array<struct<sibling: string, first: boolean>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts), 256)


def leaf_of(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields, each with its length so that none can run into the next."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[framed(f) for f in fields])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""

    def step(node: Column, at: Column) -> Column:
        sibling = F.coalesce(at["sibling"], F.lit(""))
        return F.when(at["first"], digest(sibling, node)).otherwise(digest(node, sibling))

    return F.aggregate(path, leaf, step)


def path_digest(path: Column) -> Column:
    """The digest of a path's siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda at: at["sibling"]), ""), 256)


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, a node's place in its group, and ``height``, the levels above the group's nodes.

    The nodes are sorted as a whole. Each sorted partition knows its rows' places, and the
    counts of the partitions before it make them places in the group.
    """
    place = F.monotonically_increasing_id()
    placed = staged(nodes.orderBy("group", *order).withColumn("place", place), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("n").over(group)
    parts = parts.select(
        "group",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
        F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"),
    )
    return placed.join(parts, ["group", "part"]).select(
        "group", "height", (F.col("place") + F.col("shift")).alias("rank"), "digest", "item"
    )


def _block_table(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block with its digest and its nodes, nested level by level."""
    digits = [f"digit_{i}" for i in range(levels)]
    rows = nodes.select(
        "group",
        "height",
        F.shiftright("rank", levels).alias("block"),
        *[F.getbit("rank", F.lit(i)).alias(d) for i, d in enumerate(digits)],
        "digest",
        F.col("item").alias("below"),
    ).repartition("group", "block")
    for i, digit in enumerate(digits):
        pair = F.array_sort(F.collect_list(F.struct(digit, "digest", "below")))
        rows = rows.groupBy("group", "height", "block", *digits[i + 1 :]).agg(pair.alias("below"))
        # A group of fewer levels has a single node by now, which goes up as it is.
        both = F.array_join(F.transform("below", lambda node: node["digest"]), "")
        up = F.when(F.col("height") > i, F.sha2(both, 256)).otherwise(F.col("below")[0]["digest"])
        rows = rows.withColumn("digest", up)
    return rows


def _climb(nodes: DataFrame) -> list[tuple[DataFrame, int]]:
    """Block tables from the nodes up to one block per group, with their levels."""
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    tables = []
    while not tables or tallest > 0:
        levels = max(1, min(BLOCK_LEVELS, tallest))
        blocks = staged(_block_table(nodes, levels), "manifest-blocks")
        tables.append((blocks, levels))
        nodes = blocks.select(
            "group",
            F.greatest(F.col("height") - levels, F.lit(0)).alias("height"),
            F.col("block").alias("rank"),
            "digest",
            F.struct("group", "block").alias("item"),
        )
        tallest -= levels
    return tables


def _unfolded(below: Column, height: Column, above: Column, level: int) -> Column:
    """Digest, item and path of every node at the bottom of a block."""

    def each(node: Column, place: Column) -> Column:
        step = F.struct(F.get(below, 1 - place)["digest"].alias("sibling"), (place == 1).alias("first"))
        path = F.when(height > level, F.concat(F.array(step), above)).otherwise(above)
        if level == 0:
            return F.array(F.struct(node["digest"].alias("digest"), node["below"].alias("item"), path.alias("path")))
        return _unfolded(node["below"], height, path, level - 1)

    return F.flatten(F.transform(below, each))


def _descend(blocks: DataFrame, levels: int, above: DataFrame) -> DataFrame:
    """The nodes of all blocks with their paths, from the blocks' own paths.

    ``above`` has one row per block. Both sides are stacked and grouped by block.
    """
    known = [c for c in above.columns if c not in ("group", "block")]
    stacked = blocks.select("group", "block", "height", "below").unionByName(above, allowMissingColumns=True)
    whole = stacked.groupBy("group", "block").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("height", "below", *known)]
    )
    nodes = _unfolded(F.col("below"), F.col("height"), F.col("path"), levels - 1)
    carried = [c for c in known if c != "path"]
    return whole.select(*carried, F.explode(nodes).alias("node")).select(*carried, "node.*")


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = FIELDS,
    doc_id: str = "doc_id",
    group: str = "lang",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every document's proof: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``path`` lists the siblings from the leaf up, with whether each comes first; a null
    sibling stands for a node that went up alone. ``received`` names, for fields that
    arrived from elsewhere, the column with the value as it arrived. ``received_leaf`` is
    the leaf of the row with those values.
    """
    arrived = {**{f: f for f in fields}, **(received or {})}
    leaves = docs.select(
        F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string"))).alias("group"),
        leaf_of([F.col(f) for f in fields]).alias("digest"),
        F.struct(
            F.col(doc_id).alias("doc_id"), leaf_of([F.col(arrived[f]) for f in fields]).alias("received_leaf")
        ).alias("item"),
    )
    leaves = _ranked(staged(leaves, "manifest-leaves"), ["item.doc_id", "digest"])
    of_groups = _climb(leaves)
    subroots = of_groups[-1][0].select(
        F.lit(WHOLE).alias("group"), "digest", F.struct("group", "block").alias("item")
    )
    of_whole = _climb(_ranked(subroots, ["item.group"]))

    above = of_whole[-1][0].select(
        "group", "block", F.array().cast(PATH).alias("path"), F.col("digest").alias("root")
    )
    for blocks, levels in reversed(of_whole):
        above = _descend(blocks, levels, above).select("item.*", "path", "root", F.col("digest").alias("subroot"))
    for blocks, levels in reversed(of_groups[1:]):
        above = _descend(blocks, levels, above).select("item.*", "path", "root", "subroot")
    return _descend(*of_groups[0], above).select(
        "item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "item.received_leaf"
    )


def verified_documents(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Each document's place in the manifest, and whether its received values lead to the root."""
    proofs = build_manifest(docs, received=received).withColumn(
        "folded_root", folded(F.col("received_leaf"), F.col("path"))
    )
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
