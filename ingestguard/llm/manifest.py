"""Merkle manifest of a dataset: one root digest, and for every row a witness that it belongs.

Rows of a tree are leaves in a fixed order.  Every FAN consecutive nodes,
joined, make a node one level up, until one remains.  Leaves are appended in
blocks that line up with whole subtrees.  A leaf gets the first part of its
witness when its run of siblings is complete, and another part each time a
subtree that holds it does.  The blocks' roots are in turn appended to the
tree above them, so no task ever holds more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.llm.components import stored
from ingestguard.operators.ordinals import with_ordinal

#: Nodes that make one node of the next level.
FAN = 8
#: Levels of a block, which holds FAN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4

#: The joined digests before and after a node among its siblings, per level.
WITNESS = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns, each as ``-`` if null, or else its length in bytes, ``:`` and its text."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness in a row: level by level, from left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class OpenTree:
    """A tree that grows by appending leaves; ``witnesses`` holds each leaf's steps so far."""

    def __init__(self) -> None:
        self.steps: list[tuple[str, str]] = []  # digests before and after a node among its siblings
        self.witnesses: list[list[int]] = []  # numbers of steps
        self.levels: list[list[tuple[str, list[list[int]]]]] = [[]]  # open runs: digest, witnesses below it

    def append(self, digest: str) -> None:
        witness: list[int] = []
        self.witnesses.append(witness)
        self._add(0, digest, [witness])

    def _add(self, level: int, digest: str, below: list[list[int]]) -> None:
        self.levels[level].append((digest, below))
        if len(self.levels[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.levels[level] = self.levels[level], []
        digests, members = [digest for digest, _ in run], []
        for i, (_, below) in enumerate(run):
            for witness in below:
                witness.append(len(self.steps))
            self.steps.append(("".join(digests[:i]), "".join(digests[i + 1:])))
            members += below
        if level + 1 == len(self.levels):
            self.levels.append([])
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), members)

    def close(self, height: int) -> str:
        """Complete all open runs up to ``height`` levels at least, and return the root."""
        level = 0
        while level < height or len(self.levels[level]) != 1 or any(self.levels[level + 1:]):
            if self.levels[level]:
                self._complete(level)
            level += 1
        return self.levels[level][0][0]


def _grown(nodes: pa.Table, levels: int) -> tuple[OpenTree, str]:
    """The tree over one block, whose rows are in order.  Only a tree's first block can be its last."""
    tree = OpenTree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree, tree.close(levels if nodes["block"][0].as_py() else 0)


def _with_steps(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Every node of a block with the tree's root and the witness that leads there."""
    tree, _ = _grown(nodes, levels)
    steps = tree.steps + [(step["before"], step["after"]) for step in above["witness"][0].as_py()]
    numbers, ends = [], [0]
    for witness in tree.witnesses:
        numbers += [*witness, *range(len(tree.steps), len(steps))]
        ends.append(len(numbers))
    pool = pa.StructArray.from_arrays([pa.array([s[side] for s in steps], pa.string()) for side in (0, 1)], ["before", "after"])
    return (nodes.drop_columns(["block"])
            .append_column("root", pa.array(above["root"].to_pylist() * len(nodes), pa.string()))
            .append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pool.take(pa.array(numbers, pa.int64())))))


def _with_witness(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Add root and witness to nodes (tree, place from 0, digest, and any other columns).

    The second table has one row per tree: tree, root.
    """
    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "digest": [_grown(block, levels)[1]]})

    in_blocks = nodes.withColumn("block", F.floor(F.col("place") / FAN ** levels))
    roots = stored(in_blocks.select("tree", "block", "place", "digest").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, place bigint, digest string"))
    if roots.where("place > 0").isEmpty():
        above = roots.select("tree", "place", F.col("digest").alias("root"), F.expr(f"CAST(array() AS {WITNESS})").alias("witness"))
    else:
        above = stored(_with_witness(roots, levels)[0])
    above = above.select("tree", F.col("place").alias("block"), "root", "witness")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    grown = in_blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda block, above: _with_steps(block.sort_by("place"), above, levels), f"{schema}, root string, witness {WITNESS}")
    return grown, above.where("block = 0").select("tree", "root")


def witnesses(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add subroot, root and witness to every leaf.

    ``leaves`` has the columns tree (string), key, digest (text, never null)
    and any others, which stay.  Within a tree, leaves ascend by key, nulls
    first and ties by digest, so repeated rows are leaves of their own.  The
    trees' roots, ordered by tree (null first, then by bytes), make one more
    tree, whose root stands for the whole table.  A witness lists, from the
    leaf to that root, the joined digests before and after each node among
    its siblings.  An empty table has no leaves and no root.  Each task holds
    blocks of FAN ** ``levels`` leaves, one at a time.
    """
    leaves = stored(leaves)
    numbered = with_ordinal(leaves, ["key", "digest"], "place", group_by=["tree"], first=0)
    grown, subroots = _with_witness(numbered, levels)
    placed = with_ordinal(subroots, ["tree"], "place", first=0).select(
        F.lit("").alias("tree"), "place", F.col("root").alias("digest"), F.col("tree").alias("name"))
    top = stored(_with_witness(placed, levels)[0].select("name", F.col("root").alias("top"), F.col("witness").alias("upper")))
    return grown.join(top, F.col("tree").eqNullSafe(F.col("name"))).select(
        *leaves.columns, F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("witness", "upper").alias("witness"))
