"""Message topics: Kafka, or an archived topic kept as a message table.

A message table holds rows in Spark's Kafka source layout (``MESSAGE_SCHEMA``),
so the same operators work on a live topic read and on an export.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestguard.operators.ordinals import with_row_ordinal
from ingestguard.sources.tables import read_if_there

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
MESSAGE_ID = ["topic", "partition", "offset"]

# Kafka topic names: at most 249 of these characters.
_TOPIC_NAME = re.compile(r"^[A-Za-z0-9._-]{1,249}$")


class InvalidName(ValueError):
    """A topic or table name that the target system would reject."""


def validate_topic_name(topic: str) -> str:
    if not isinstance(topic, str) or not _TOPIC_NAME.match(topic) or topic in (".", ".."):
        raise InvalidName(f"invalid topic name {topic!r}")
    return topic


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Batch-read a live Kafka topic between two offsets (needs the Kafka connector)."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load())


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append one keyless message per row of a ``value`` column to a live topic (at least once)."""
    (values.select(F.col("value").cast("binary"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", validate_topic_name(topic))
     .save())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset); exported copies are identical."""
    return messages.dropDuplicates(MESSAGE_ID)


def distinct_facts(messages: DataFrame, *facts) -> DataFrame:
    """One row per message identity with only ``facts`` about it, columns or expressions.

    Values themselves are not shuffled where a flag, a length or a hash will do.
    """
    return messages.select(*MESSAGE_ID, *facts).distinct()


def topic_scan(messages: DataFrame, topic: str = "claims.ingest") -> DataFrame:
    """Every message of one topic from its earliest to its latest offset, once each.

    The topic name compares exactly, so a name with a stray space is another
    topic.  The filter reaches the Parquet scan of an archived topic.
    """
    return (messages.where(F.col("topic") == F.lit(topic))
            .dropDuplicates(["partition", "offset"]))


def read_message_table(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_there(spark, path, MESSAGE_SCHEMA)


def read_message_log(spark: SparkSession, append_path: str,
                     archive: str | None = None) -> DataFrame | None:
    """The messages of an append folder on top of an optional read-only archive."""
    parts = [read_message_table(spark, p) for p in (archive, append_path) if p]
    parts = [p.select(*MESSAGE_COLUMNS) for p in parts if p is not None]
    if not parts:
        return None
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log


def next_messages(values: DataFrame, log: DataFrame | None, topic: str,
                  partitions: int | None = None, default_partitions: int = 6,
                  timestamp: dt.datetime | None = None) -> DataFrame:
    """One keyless message per row of ``values.value``, placed after those of ``log``.

    Within each topic partition offsets continue after the last one, with no
    gaps.  Rows are spread round-robin over the partitions (an existing topic
    keeps its partition count; a new one gets ``partitions`` or
    ``default_partitions``).  Every message of one call carries the same
    create time.  Other columns of ``values`` stay.  Nothing is written.
    """
    spark = values.sparkSession
    validate_topic_name(topic)
    ends: list = []
    count = partitions
    if log is not None:
        mine = log.where(F.col("topic") == F.lit(topic))
        # One row per topic partition, fixed before anything is appended.
        ends = mine.groupBy("partition").agg((F.max("offset") + 1).alias("_next")).collect()
        if count is None and ends:
            count = max(r["partition"] for r in ends) + 1
    count = count or default_partitions
    stamp = timestamp or dt.datetime.now(dt.timezone.utc)

    others = [c for c in values.columns if c != "value"]
    body = values.select(*others, F.col("value").cast("binary").alias("value"))
    numbered = with_row_ordinal(body, name="_i", first=0)
    staged = numbered.select(
        *others,
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.col("_i"), F.lit(count)).cast("int").alias("partition"),
        F.floor(F.col("_i") / F.lit(count)).cast("bigint").alias("_rank"),
        F.lit(stamp).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    offset = F.col("_rank")
    if ends:
        starts = spark.createDataFrame([(r["partition"], r["_next"]) for r in ends],
                                       "partition int, _next bigint")
        staged = staged.join(F.broadcast(starts), "partition", "left")
        offset = F.coalesce(F.col("_next"), F.lit(0)) + F.col("_rank")
    # Computed from checkpointed rows and fixed start offsets, so every
    # evaluation (the write, a retried task, the caller) gives the same rows.
    return staged.select(*others, "key", "value", "topic", "partition",
                         offset.cast("bigint").alias("offset"), "timestamp", "timestampType")


def append_messages(messages: DataFrame, table_path: str) -> None:
    """Append messages, already placed in their topics, to a message table."""
    (messages.select(*MESSAGE_COLUMNS).sortWithinPartitions("topic", "partition", "offset")
     .write.mode("append").parquet(table_path))


def topic_publish(values: DataFrame, table_path: str, topic: str,
                  partitions: int | None = None, default_partitions: int = 6,
                  timestamp: dt.datetime | None = None, archive: str | None = None) -> DataFrame:
    """Append one keyless message per row of ``values.value`` to a topic of a message table.

    Messages are placed as by ``next_messages`` and returned.  Only one
    publisher may write to a topic of the table at a time.  With ``archive``,
    the topic also holds the messages of that read-only table, and offsets
    continue after them; nothing is copied from it.
    """
    log = read_message_log(values.sparkSession, table_path, archive)
    appended = next_messages(values.select("value"), log, topic, partitions, default_partitions, timestamp)
    append_messages(appended, table_path)
    return appended
