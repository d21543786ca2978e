"""Streaming jobs over a message topic.

A stream of messages comes from a live Kafka topic or from files in the
Kafka source layout arriving in a folder.  Each job keeps its progress and
its state in a checkpoint folder, so it resumes after a stop.  Sinks are
written with ``foreachBatch`` and only ever appended to: every row carries
the ``batch_id`` that wrote it, a replayed batch writes the same rows again
under the same id, and readers take one row per key (the one of the latest
batch).  So a replay or a restart never shows a duplicate and nothing is
ever deleted.

Identities seen so far are kept in the state store (``dropDuplicates``),
which is what lets a copy delivered in a later batch, or after a restart,
be dropped.  At scale use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestguard.functions.text import utc_hour
from ingestguard.functions.json_fields import json_string
from ingestguard.operators.claims import latest_per_claim
from ingestguard.operators.messages import with_message_problem
from ingestguard.operators.transforms import cells_from_messages
from ingestguard.sources.topics import MESSAGE_COLUMNS, MESSAGE_ID, MESSAGE_SCHEMA
from ingestguard.sources.wide_column import wide_column_put

BATCH = "batch_id"


def message_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages in the Kafka source layout from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """Messages of live Kafka topics from ``starting_offsets`` (needs the Kafka connector)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())


def unique_messages(messages: DataFrame, copies_within: str | None = None) -> DataFrame:
    """One row per message identity across all batches and restarts.

    By default every identity seen is kept in the state store, so a copy is
    dropped however late it comes.  ``copies_within`` (such as '7 days')
    bounds the state instead: identities are forgotten once the event-time
    watermark has passed them by that much, which is exact as long as
    copies arrive within that delay.
    """
    if copies_within is None:
        return messages.dropDuplicates(MESSAGE_ID)
    return (messages.withWatermark("timestamp", copies_within)
            .dropDuplicatesWithinWatermark(MESSAGE_ID))


def append_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Append one micro-batch to a sink folder, tagged with its batch id."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy(BATCH).parquet(sink))


def last_finished_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that a stream has written in full, by its checkpoint folder; -1 before the first."""
    try:
        finished = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    number = F.regexp_extract("path", r"/(\d+)$", 1).try_cast("bigint")
    return finished.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]


def latest_rows(spark: SparkSession, sink: str, key: Sequence[str],
                empty_schema: str | None = None) -> DataFrame:
    """One row per key from an appended sink: the row of the latest batch.

    A sink that no batch has written to yet reads as empty with ``empty_schema``.
    """
    try:
        rows = spark.read.parquet(sink)
    except AnalysisException:
        if empty_schema is None:
            raise
        return spark.createDataFrame([], empty_schema)
    values = [c for c in rows.columns if c not in (*key, BATCH)]
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return rows.groupBy(*key).agg(latest.alias("_v")).select(*key, *[f"_v.{c}" for c in values])


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
         mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _finish(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def topic_to_wide_column(messages: DataFrame, table: str, checkpoint: str,
                         topic: str = "claims.ingest", once: bool = True) -> StreamingQuery:
    """Store every new message of ``topic`` with a value as a cell of a wide-column table.

    Cell keys name the message's place in the topic and storing skips cell
    versions already present, so a replayed batch writes nothing twice.
    """
    cells = cells_from_messages(messages.where(F.col("topic") == F.lit(topic)))
    return _finish(_run(cells, checkpoint, lambda df, _: wide_column_put(df, table)), once)


def partition_counts(messages: DataFrame, sink: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Running messages and last offset per topic partition, each message counted once."""
    counts = (messages.dropDuplicates(MESSAGE_ID).groupBy("topic", "partition")
              .agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset")))
    return _finish(_run(counts, checkpoint, lambda df, i: append_batch(df, sink, i), "update"),
                   once)


def dedup_messages(messages: DataFrame, sink: str, checkpoint: str,
                   once: bool = True, copies_within: str | None = None) -> StreamingQuery:
    """Pass each message identity downstream once, dropping redelivered copies."""
    unique = unique_messages(messages, copies_within).select(*MESSAGE_COLUMNS)
    return _finish(_run(unique, checkpoint, lambda df, i: append_batch(df, sink, i)), once)


def claim_latest_upsert(messages: DataFrame, sink: str, checkpoint: str,
                        topic: str = "claims.ingest", once: bool = True) -> StreamingQuery:
    """Keep each claim's latest message (greatest timestamp, partition, offset) up to date.

    The state holds the latest message per claim, so an older message
    arriving late never replaces a newer one; each batch upserts the claims
    it changed.
    """
    unique = messages.where(F.col("topic") == F.lit(topic)).dropDuplicates(MESSAGE_ID)
    claims = (with_message_problem(unique.select("partition", "offset", "timestamp", "value"))
              .where(F.col("problem").isNull())
              .select(json_string(F.col("_obj"), "claim_id").alias("claim_id"),
                      json_string(F.col("_obj"), "status").alias("status"),
                      json_string(F.col("_obj"), "policy_no").alias("policy_no"),
                      "timestamp", "partition", "offset")
              .where(F.col("claim_id").isNotNull()))
    return _finish(_run(latest_per_claim(claims), checkpoint,
                        lambda df, i: append_batch(df, sink, i), "update"), once)


def hourly_counts(messages: DataFrame, sink: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Messages and bytes per topic per event-time hour; a late message updates its own hour."""
    counts = (messages.dropDuplicates(MESSAGE_ID)
              .groupBy("topic", utc_hour("timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes")))
    return _finish(_run(counts, checkpoint, lambda df, i: append_batch(df, sink, i), "update"),
                   once)


def message_quarantine(messages: DataFrame, main_sink: str, quarantine_sink: str,
                       checkpoint: str, once: bool = True) -> StreamingQuery:
    """Route messages that are not usable JSON objects to quarantine; the rest flow on."""
    judged = with_message_problem(messages.dropDuplicates(MESSAGE_ID)).drop("_obj")

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            append_batch(df.where(F.col("problem").isNotNull())
                         .select("topic", "partition", "offset", "problem"),
                         quarantine_sink, batch_id)
            append_batch(df.where(F.col("problem").isNull()).select(*MESSAGE_COLUMNS),
                         main_sink, batch_id)
        finally:
            df.unpersist()

    return _finish(_run(judged, checkpoint, route), once)
