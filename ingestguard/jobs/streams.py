"""Streaming jobs that read ``claim_messages`` as a stream of arriving message files.

Each job runs until every file present has been processed
(``availableNow``), then returns its final sink table.  Sink and checkpoint
lie in ``run_folder``, by default a new one.  Run again with the same folder,
a job takes only the messages that arrived since, also after a stop midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestguard.jobs.common import job_dir, run_table, work_database
from ingestguard.sources.tables import table_path
from ingestguard.sources.topics import MESSAGE_ID, MESSAGE_SCHEMA
from ingestguard.sources.wide_column import CELL_COLUMNS, ensure_wide_column_table
from ingestguard.streaming import topics as streams

TOPIC = "claims.ingest"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed messages, be they one file or a folder in which files arrive.

    A stream takes a plain path for a folder, but a pattern may also name a file.
    As a pattern may match nothing, the table is looked up first: one that is missing fails here.
    """
    spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "claim_messages"))
    return streams.message_file_stream(spark, f"{tables_dir.rstrip('/')}/claim_messages[.]parquet", "*")


def streaming_topic_to_wide_column(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Store every new 'claims.ingest' message as a cell; resumes without loss or duplicates."""
    folder = run_folder or job_dir(spark, "streaming_topic_to_wide_column")
    name = ensure_wide_column_table(spark, run_table("claims_stream", folder), f"{folder}/cells",
                                    work_database(spark), ("cf",))
    streams.topic_to_wide_column(_stream(spark, tables_dir), name, f"{folder}/checkpoint", TOPIC)
    return spark.table(name).select(*CELL_COLUMNS)


def streaming_partition_counts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Running message count and last offset per topic partition."""
    folder = run_folder or job_dir(spark, "streaming_partition_counts")
    streams.partition_counts(_stream(spark, tables_dir), f"{folder}/sink", f"{folder}/checkpoint")
    return streams.latest_rows(spark, f"{folder}/sink", ["topic", "partition"],
                               "topic string, partition int, messages bigint, last_offset bigint")


def streaming_dedup_messages(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Each message identity once, redelivered copies dropped."""
    folder = run_folder or job_dir(spark, "streaming_dedup_messages")
    streams.dedup_messages(_stream(spark, tables_dir), f"{folder}/sink", f"{folder}/checkpoint")
    return streams.latest_rows(spark, f"{folder}/sink", MESSAGE_ID, MESSAGE_SCHEMA).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def streaming_claim_latest_upsert(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Each claim's current state, upserted from the stream of claim messages."""
    folder = run_folder or job_dir(spark, "streaming_claim_latest_upsert")
    streams.claim_latest_upsert(_stream(spark, tables_dir), f"{folder}/sink",
                                f"{folder}/checkpoint", TOPIC)
    return streams.latest_rows(spark, f"{folder}/sink", ["claim_id"],
                               "claim_id string, status string, policy_no string, timestamp timestamp, "
                               "partition int, offset bigint, messages bigint")


def streaming_hourly_counts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Messages and bytes per topic per event-time hour, late messages included."""
    folder = run_folder or job_dir(spark, "streaming_hourly_counts")
    streams.hourly_counts(_stream(spark, tables_dir), f"{folder}/sink", f"{folder}/checkpoint")
    return streams.latest_rows(spark, f"{folder}/sink", ["topic", "hour"],
                               "topic string, hour timestamp, messages bigint, bytes bigint")


def streaming_message_quarantine(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """The quarantine table of messages that are not usable JSON objects."""
    folder = run_folder or job_dir(spark, "streaming_message_quarantine")
    streams.message_quarantine(_stream(spark, tables_dir), f"{folder}/main",
                               f"{folder}/quarantine", f"{folder}/checkpoint")
    return streams.latest_rows(spark, f"{folder}/quarantine", MESSAGE_ID,
                               "topic string, partition int, offset bigint, problem string")
