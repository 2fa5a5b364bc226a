"""Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

Rows are the leaves of one tree per group, for example per source. Every FANOUT
consecutive nodes are digested into one node above them until a single one is left, and
the roots of the groups are joined into one root in the same way. A row's witness is
what stands beside it on each level, so whoever knows the root can check a single row
without reading any other.

Witnesses grow while leaves are appended in order: when the siblings of a subtree are
complete, the witnesses of all leaves below it get longer at once, because each part is
kept once, at the subtree that it belongs to. Spark builds aligned blocks of all trees in
parallel. The roots of these blocks are then appended like leaves of smaller trees, until
one root is left, and what stands beside them lengthens the witnesses of their leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.storage import stored

FANOUT = 16
# Levels that one task builds. A block has up to FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

WITNESS = "array<struct<left: string, right: string>>"
NODE = "tree long, at long, size long, digest string"


class Subtree:
    """A digest and, once its siblings are complete, what stands beside it and the subtree above."""

    __slots__ = ("above", "digest", "left", "right")

    def __init__(self, digest: str):
        self.digest, self.above = digest, None

    def witness(self) -> list[tuple[str, str]]:
        """What stands on the left and on the right, level by level upwards, as far as it is complete."""
        parts, node = [], self
        while node.above:
            parts.append((node.left, node.right))
            node = node.above
        return parts


class Tree:
    """Leaves appended from left to right."""

    def __init__(self, levels: int):
        self.open: list[list[Subtree]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> Subtree:
        """Add a leaf, and complete every subtree that it fills."""
        leaf = Subtree(digest)
        self.open[0].append(leaf)
        for level, run in enumerate(self.open[:-1]):
            if len(run) < FANOUT:
                break
            self._complete(level)
        return leaf

    def _complete(self, level: int) -> None:
        """Join the open nodes of a level into one above them, which lengthens their leaves' witnesses."""
        run, self.open[level] = self.open[level], []
        digests = "".join(node.digest for node in run)
        above, start = Subtree(hashlib.sha256(digests.encode()).hexdigest()), 0
        for node in run:
            end = start + len(node.digest)
            node.left, node.right, node.above = digests[:start], digests[end:], above
            start = end
        self.open[level + 1].append(above)

    def close(self) -> str:
        """Complete what is still open; the digest of the whole tree."""
        for level, _ in enumerate(self.open[:-1]):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0].digest


def _grown(nodes: pa.Table) -> tuple[Tree, list[Subtree]]:
    """The tree of one block of nodes, and its leaves."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT**levels < nodes["size"][0].as_py():
        levels += 1
    tree = Tree(levels)
    return tree, [tree.append(digest) for digest in nodes["digest"].to_pylist()]


def _block_root(nodes: pa.Table) -> pa.Table:
    """The root of one block, as a node of a tree of blocks."""
    nodes = nodes.sort_by("at")
    tree, _ = _grown(nodes)
    place, at, size = (nodes[name][0].as_py() for name in ("tree", "at", "size"))
    return pa.table({"tree": [place], "at": [at // BLOCK], "size": [-(-size // BLOCK)], "digest": [tree.close()]})


def _witnessed(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of one block with roots and witnesses, which go on with that of the block's root."""
    nodes = nodes.sort_by("at")
    tree, leaves = _grown(nodes)
    tree.close()
    rest = [(part["left"], part["right"]) for part in above["witness"][0].as_py()]
    parts = [leaf.witness() + rest for leaf in leaves]
    left, right = (pa.array([part[side] for row in parts for part in row], pa.string()) for side in (0, 1))
    offsets = pa.array([i * len(parts[0]) for i in range(len(parts) + 1)], pa.int32())
    found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([left, right], ["left", "right"]))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes.append_column("witness", found)


def _proved(nodes: DataFrame, largest: int, trees: int) -> DataFrame:
    """``nodes`` (NODE and more) with subroot (the root of their tree), root and witness.

    ``largest`` is the size of the largest of ``trees`` trees.
    """
    if largest > 1:
        block = [F.col("tree"), F.floor(F.col("at") / BLOCK).alias("block")]
        blocks = stored(nodes.groupBy(*block).applyInArrow(_block_root, NODE), "blocks")
        above = _proved(blocks, -(-largest // BLOCK), trees)
        schema = T.StructType([*nodes.schema, *above.schema[-3:]])
        return nodes.groupBy(*block).cogroup(above.groupBy("tree", "at")).applyInArrow(_witnessed, schema)
    if trees > 1:
        roots = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("size"), "digest")
        above = _proved(roots, trees, 1).select(F.col("at").alias("tree"), "root", "witness")
        return nodes.withColumn("subroot", F.col("digest")).join(above, "tree").select(*nodes.columns, "subroot", "root", "witness")
    return nodes.select("*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))


def _numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a column ``name``, their number from 0 on in the given order."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "numbered").withColumn("task", F.shiftright("place", 33))
    # One row for each task that sorted a part of the rows.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    tasks = tasks.select("task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(tasks), "task").select(*rows.columns, (F.col("place") + F.col("shift")).alias(name))


def leaf(*columns: Column) -> Column:
    """Digest of values that tells apart null, empty text and where each value ends."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prove(rows: DataFrame, digest: Column, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the manifest of ``rows`` and the proof of each.

    Returns one row per input row: ``row`` (a struct of all input columns), ``leaf``
    (its ``digest``), ``subroot`` (of its group), ``root`` and ``witness``, see
    ``folded`` and ``siblings``. In a group, rows follow each other by ``order``, null
    first, and rows that tie by their digests; null is a group of its own, the first.
    An empty table has no root. ``rows`` need not hold the values that were digested,
    so long texts can be left out once ``digest`` is a column.
    """
    row = F.struct(*[rows[f"`{name}`"] for name in rows.columns])
    leaves = rows.select(row.alias("row"), rows[f"`{group}`"].alias("group"), rows[f"`{order}`"].alias("order"), digest.alias("digest"))
    leaves = _numbered(leaves, ["group", "order", "digest"], "number")
    groups = leaves.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    # Stored, so that Spark knows its size and can split a group with very many rows when it joins.
    groups = stored(_numbered(groups, ["first"], "tree").withColumnRenamed("group", "_group"), "groups")
    largest, trees = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    nodes = leaves.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "size", "digest", "row"
    )
    return _proved(nodes, largest or 0, trees).select("row", F.col("digest").alias("leaf"), "subroot", "root", "witness")


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text, level by level and from left to right."""
    return F.array_join(F.transform(witness, lambda part: F.concat(part["left"], part["right"])), "")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to; another one than the manifest's if the row was changed."""
    return F.aggregate(witness, leaf, lambda digest, part: F.sha2(F.concat(part["left"], digest, part["right"]).cast("binary"), 256))
