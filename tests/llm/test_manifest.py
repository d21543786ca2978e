"""The dataset manifest against a tree built the plain way, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ingestguard.llm.manifest import fold, row_digest, siblings, witnesses

LEAVES = "tree string, key bigint, digest string, digest_found string"


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings from the bottom up in a row."""
    nodes, found = [(leaf, [i]) for i, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for digest, below in run:
                for i in below:
                    found[i] += "".join(d for d, b in run if b is not below)
        nodes = [(joined([d for d, _ in run]), [i for _, b in run for i in b]) for run in runs]
    return nodes[0][0], found


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_witnesses_equal_a_plain_tree(spark, levels):
    trees = {None: 1, "": 8, "a": 9, "b": 64, "z": 65, "é": 150}
    rows = [(tree, None if i == 0 else i // 2, joined([f"{tree}{i // 2}"]), joined([f"{tree}{i // 2}", "x" * (i % 3)]))
            for tree, n in trees.items() for i in range(n)]  # keys repeat, one is null
    expected, roots = {}, []
    for tree in trees:
        own = sorted((-1 if r[1] is None else r[1], r[2]) for r in rows if r[0] == tree)
        root, found = plain_tree([digest for _, digest in own])
        roots.append(root)
        expected[tree] = sorted(zip([digest for _, digest in own], found))
    top, upper = plain_tree(roots)
    result = witnesses(spark.createDataFrame(rows, LEAVES), levels).select(
        "*", siblings(F.col("witness")).alias("siblings"), fold(F.col("digest"), F.col("witness")).alias("own"),
        fold(F.col("digest_found"), F.col("witness")).alias("other")).collect()
    for (tree, leaves), subroot, above in zip(expected.items(), roots, upper):
        assert sorted((r.digest, r.siblings) for r in result if r.tree == tree) == [(d, s + above) for d, s in leaves]
        assert {r.subroot for r in result if r.tree == tree} == {subroot}
    assert all(r.root == r.own == top and (r.other == top) == (r.digest == r.digest_found) for r in result)


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é"), (1, "-", "")], "a bigint, b string, c string")
    found = [r[0] for r in row.select(row_digest("a", "b", "c")).collect()]
    assert found == [joined(["2:12-2:é"]), joined(["1:11:-0:"])]


def test_a_single_leaf_and_an_empty_table(spark):
    one = witnesses(spark.createDataFrame([("t", 1, "ab", "ab")], LEAVES)).collect()[0]
    assert (one.subroot, one.root, one.witness) == ("ab", "ab", [])
    assert witnesses(spark.createDataFrame([], LEAVES)).count() == 0
