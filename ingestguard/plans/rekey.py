"""Republish a topic under a key of its own, so that related messages share a partition in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestguard.functions.json_fields import json_string
from ingestguard.operators.messages import with_message_problem
from ingestguard.operators.ordinals import with_ordinal
from ingestguard.plans.ingest import Journal, append_planned
from ingestguard.sources.tables import read_if_there
from ingestguard.sources.topics import MESSAGE_COLUMNS, topic_scan, validate_topic_name


def rekey_by_claim(messages: DataFrame, topic: str, new_topic: str, message_table: str, journal: Journal,
                   rejected_path: str, partitions: int = 6) -> DataFrame:
    """Append every claim message of ``topic`` to ``new_topic``, keyed by its claim_id.

    All messages of a claim go to one partition, in the order of timestamp,
    old partition and old offset.  Values and timestamps stay as they are.
    Messages without a claim are appended to the folder ``rejected_path``.

    Called again, also after a stop, it publishes only messages that the
    journal does not have yet, after those that are there.  They are numbered
    in ranges of time, so no task holds a whole partition.

    Returns source_partition, source_offset and the new message.
    """
    spark = messages.sparkSession
    validate_topic_name(new_topic)
    planned, source = journal.planned(spark), ["source_partition", "source_offset"]
    old = topic_scan(messages, topic).withColumnsRenamed({"partition": source[0], "offset": source[1]})
    if planned is not None:
        old = old.join(planned.select(*source), source, "left_anti")
    judged = with_message_problem(old).withColumn("_claim", json_string(F.col("_obj"), "claim_id"))
    fresh = judged.where("_claim IS NOT NULL").select(
        *source, F.encode("_claim", "UTF-8").alias("key"), "value", F.lit(new_topic).alias("topic"),
        F.pmod(F.xxhash64("_claim"), F.lit(partitions)).cast("int").alias("partition"), "timestamp", "timestampType")
    numbered = with_ordinal(fresh, ["timestamp", *source], "offset", group_by=["partition"], first=0)
    if planned is not None:
        ends = planned.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))  # one row per partition
        numbered = numbered.join(F.broadcast(ends), "partition", "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_next", F.lit(0)))
    rejected, known = judged.where("_claim IS NULL"), read_if_there(spark, rejected_path)
    if known is not None:
        rejected = rejected.join(known.select(*source), source, "left_anti")
    rejected.select(*source, "key", "value", "timestamp", "timestampType").checkpoint().write.mode("append").parquet(rejected_path)
    if not numbered.isEmpty():
        journal.add(numbered.select(*source, *MESSAGE_COLUMNS))
    append_planned(spark, message_table, journal)
    found = journal.planned(spark)
    return numbered.select(*source, *MESSAGE_COLUMNS) if found is None else found
