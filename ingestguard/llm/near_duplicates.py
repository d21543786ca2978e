"""Group documents whose sets of five-word shingles are alike (Jaccard 0.75 or more).

Exact copies collapse into one representative first.  Min-max signatures,
cut into bands, put similar representatives into common buckets.  Within a
bucket documents are compared with a few hubs, not with each other, and whatever
links to a hub is settled as one group.  Documents of buckets that still hold
several groups then move to buckets of their rarest shingles.  Two linked
documents always share one of these, while documents that have only a common
passage between them do not, so they are never compared with each other.
Links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestguard.llm.components import components, stored
from ingestguard.llm.shingles import band_keys, shingle_hashes, shingle_sets
from ingestguard.llm.token_ids import slices
from ingestguard.workspace import run_dir

#: Percentage of two documents' shingles that both have, from which they are linked.
LINKED = 75
#: Documents that one task compares with a hub at a time.
HUB_SHARE = 256

#: Turns in which a document meets a single hub.
SINGLE_HUBS = 4
#: How many times more hubs each turn takes from buckets that still hold several groups.
MORE_HUBS = 4


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (equal for equal sets only) and the band keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 19):
            hashes, ends = shingle_hashes(batch["text"])
            sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            keys, row = band_keys(hashes, ends), iter(range(len(sets)))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([(s * (s >> np.uint64(7))).sum() for s in sets], np.uint64).view(np.int64)),
                pa.array([keys[next(row)] if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by hub and share, the hub's own text first."""
    hub, hub_set = None, np.zeros(0, np.uint64)
    for batch in slices(batches, max_bytes=1 << 20):
        rows = []
        for a, share, b, own in zip(*(batch[c].to_pylist() for c in ("a", "share", "b")), shingle_sets(batch["text"])):
            if b is None:
                hub, hub_set = (a, share), own
                continue
            assert hub == (a, share), "the hub's text comes first"
            at = np.minimum(np.searchsorted(hub_set, own), len(hub_set) - 1)
            both = int((hub_set[at] == own).sum())
            rows.append((a, b, 100 * both >= LINKED * (len(own) + len(hub_set) - both)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["a", "b", "linked"])


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, linked) for pairs of documents, each hub ``a`` sent once per HUB_SHARE partners."""
    place = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    shared = stored(pairs.withColumn("share", F.floor((place - 1) / HUB_SHARE)))
    members = shared.join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "share", "b", "text")
    hubs = shared.select("a", "share").distinct().join(texts.withColumnRenamed("doc_id", "a"), "a").select(
        "a", "share", F.lit(None).cast("bigint").alias("b"), "text")
    return stored(members.unionByName(hubs).repartition("a", "share")
                  .sortWithinPartitions("a", "share", F.asc_nulls_first("b"))
                  .mapInArrow(_compare, "a bigint, b bigint, linked boolean"))


def rare_shingle_buckets(open_buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """key, doc_id, n, rank and group: documents that share one of their rarest shingles.

    With shingles in one order for all documents, from rare to common, two sets
    that have LINKED percent of their union in common meet within the first
    n - ceil(LINKED * n / 100) + 1 shingles of each.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(batch["text"])
            row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("doc_id", "n", "group")),
                 pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "n", "group", "key"])

    documents = open_buckets.select("doc_id", "n", "group").distinct()
    shingles = stored(texts.join(documents, "doc_id").select("doc_id", "n", "group", "text").mapInArrow(
        explode, "doc_id bigint, n bigint, group bigint, key bigint"))
    # Only shingles of several groups can lead to a new link; the others come first in the order.
    counts = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("group").alias("low"),
                                         F.max("group").alias("high")).where("low != high").select("key", "documents")
    own, in_bucket = Window.partitionBy("doc_id"), Window.partitionBy("key")
    # If this is the first shingle that two documents share, they share at most those from here on.
    first = stored(shingles.join(counts, "key").withColumn("place", F.row_number().over(own.orderBy("documents", "key")))
                   .withColumn("common", F.count(F.lit(1)).over(own) - F.col("place") + 1)
                   .where(F.col("common") >= F.ceil(F.col("n") * LINKED / 100))
                   .select("key", "doc_id", "n", "common", "group"))
    # A document leaves a bucket where even the smallest set is too large for the shingles it can share.  Its best
    # partner has just these shingles, or is the smallest set if all have more; smaller sets there change nothing.
    smallest = first.groupBy("key").agg(F.min("n").alias("smallest"))
    return stored(first.join(smallest, "key").withColumn("best", F.greatest("common", "smallest"))
                  .where(may_link("n", "common", "best", "best")).drop("smallest", "best")
                  .withColumn("rank", F.row_number().over(in_bucket.orderBy("doc_id"))))


def may_link(n: str, common: str, other_n: str, other_common: str) -> Column:
    """Can two sets of ``n`` shingles be linked, if each shares at most its ``common`` ones with the other?"""
    both = F.least(common, other_common)
    return 100 * both >= LINKED * (F.col(n) + F.col(other_n) - both)


def _group(buckets: DataFrame, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, group) of all bucket members, from confirmed links."""
    groups = ids.select("doc_id", F.col("doc_id").alias("group"))
    tested = None
    first, last = 1, 1  # ranks in the bucket of this turn's hubs
    open_buckets = buckets.withColumn("group", F.col("doc_id")).withColumn("common", F.col("n"))
    single = SINGLE_HUBS
    while True:
        hubs = open_buckets.where(F.col("rank").between(first, last)).select(
            "key", F.col("doc_id").alias("a"), F.col("rank").alias("hub_rank"), F.col("group").alias("hub_group"),
            F.col("n").alias("hub_n"), F.col("common").alias("hub_common"))
        pairs = open_buckets.join(hubs, "key").where(
            (F.col("rank") > F.col("hub_rank")) & (F.col("group") != F.col("hub_group"))
            & may_link("n", "common", "hub_n", "hub_common")).select(
            "a", F.col("doc_id").alias("b"))
        if tested is not None:
            pairs = pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti")
        # At first every document meets one hub a turn, which settles most groups.
        pairs = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b") if single else pairs.distinct()
        found = confirm(pairs, texts)
        tested = found if tested is None else tested.unionByName(found)
        linked = found.where("linked")
        if not linked.isEmpty():
            named = groups.withColumnRenamed("doc_id", "a").withColumnRenamed("group", "group_a")
            joined = components(linked.join(named, "a").join(groups.withColumnRenamed("doc_id", "b"), "b").select(
                F.col("group_a").alias("a"), F.col("group").alias("b")))
            groups = stored(groups.join(joined, F.col("group") == F.col("id"), "left").select(
                "doc_id", F.coalesce("component", "group").alias("group")))
        if not single:
            first, last = last + 1, MORE_HUBS * last + 1
        # A bucket stays open while it holds several groups and ranks that were no hubs yet.
        regrouped = open_buckets.drop("group").join(groups, "doc_id")
        mixed = regrouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                             F.max("rank").alias("size")).where(
            (F.col("low") != F.col("high")) & (F.col("size") > first)).select("key")
        open_buckets = stored(regrouped.join(mixed, "key").select("key", "doc_id", "n", "common", "rank", "group"))
        if single == 1:
            open_buckets = rare_shingle_buckets(open_buckets, texts)
        single = max(0, single - 1)
        if open_buckets.isEmpty():
            return groups


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    component_id is the least doc_id reachable over links; its document is
    kept.  A document without words is linked with nothing.  Rows with one
    doc_id and equal texts count as one document.  Rows without a doc_id take
    the component of a like document, and are kept if there is none.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "near_duplicates")
    signatures(documents).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")

    classes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("first")))
    chosen = signed.join(classes.withColumnRenamed("first", "doc_id"),
                         ["doc_id", "set_a", "set_b", "n_shingles"]).select("doc_id", F.col("n_shingles").alias("n"), "bands")
    in_bucket = Window.partitionBy("key")
    buckets = stored(chosen.dropDuplicates(["doc_id"]).select("doc_id", "n", F.explode("bands").alias("key"))
                     .withColumn("rank", F.row_number().over(in_bucket.orderBy("doc_id")))
                     .withColumn("size", F.max("rank").over(in_bucket))
                     .where("size > 1").drop("size"))
    ids = stored(buckets.select("doc_id").distinct())
    documents.select("doc_id", "text").join(ids, "doc_id").write.parquet(f"{path}/texts")
    groups = _group(buckets, spark.read.parquet(f"{path}/texts").dropDuplicates(["doc_id"]), ids)

    found = classes.join(groups, F.col("first") == F.col("doc_id"), "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.coalesce("group", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signed.join(found, (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b"))
                        & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))
