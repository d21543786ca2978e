"""Jobs over the archived claim topic ``claim_messages`` (Kafka source layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestguard.jobs.common import job_dir, new_table_name, run_table, table, work_database
from ingestguard.operators import claims as claim_ops
from ingestguard.operators import messages as ops
from ingestguard.operators import sketches
from ingestguard.operators.transforms import (
    cells_from_messages,
    decode_messages as decode,
    message_row_key as row_keys,
)
from ingestguard.plans.ingest import Journal
from ingestguard.plans.loads import fold_sink
from ingestguard.plans.rekey import rekey_by_claim
from ingestguard.sources.catalog import table_overwrite
from ingestguard.sources.topics import MESSAGE_ID
from ingestguard.sources.topics import topic_scan as scan_topic
from ingestguard.sources.wide_column import CELL_COLUMNS, ensure_wide_column_table
from ingestguard.sources.wide_column import wide_column_put as put_cells

TOPIC = "claims.ingest"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "claim_messages")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of topic 'claims.ingest', once per (partition, offset)."""
    return scan_topic(_messages(spark, tables_dir), TOPIC)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's bytes as text, over all topics."""
    return decode(_messages(spark, tables_dir))


def message_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The '<epoch millis>-<string hash>' row key of every message."""
    return row_keys(_messages(spark, tables_dir))


def wide_column_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each 'claims.ingest' message with a value as one cell of a new table."""
    folder = job_dir(spark, "wide_column_put")
    name = ensure_wide_column_table(spark, run_table("claims_ingest", folder), f"{folder}/cells",
                                    work_database(spark), ("cf",))
    put_cells(cells_from_messages(scan_topic(_messages(spark, tables_dir), TOPIC)), name)
    return spark.table(name).select(*CELL_COLUMNS)


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, null values and keys."""
    return ops.topic_partition_offsets(_messages(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing offsets inside each topic partition."""
    return ops.topic_offset_gaps(_messages(spark, tables_dir))


def message_json_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not usable JSON objects, written to a quarantine table."""
    path = f"{job_dir(spark, 'message_json_validation')}/quarantine"
    ops.message_json_validation(_messages(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def republished_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values published more than once to the same topic."""
    return ops.republished_messages(_messages(spark, tables_dir))


def claim_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest message of each claim on 'claims.ingest'."""
    return claim_ops.claim_latest_state(_messages(spark, tables_dir), TOPIC)


def topic_compaction_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What log compaction keeps: the last message per key in each partition."""
    return ops.topic_compaction_by_key(_messages(spark, tables_dir))


def top_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest keys per topic."""
    return ops.top_message_keys(_messages(spark, tables_dir), 10)


def key_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys found in more than one partition of their topic."""
    return ops.key_partition_spread(_messages(spark, tables_dir))


def topic_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per topic per UTC hour."""
    return ops.topic_hourly_counts(_messages(spark, tables_dir))


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a timestamp earlier than one at a lower offset of their partition."""
    return ops.out_of_order_messages(_messages(spark, tables_dir))


def duplicate_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message positions (topic, partition, offset) exported more than once."""
    return ops.duplicate_keys(_messages(spark, tables_dir), MESSAGE_ID)


def claim_messages_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed claims from the 'claims.ingest' messages, written to a warehouse table."""
    path = f"{job_dir(spark, 'claim_messages_parsed')}/claims"
    return table_overwrite(claim_ops.claim_messages_parsed(_messages(spark, tables_dir), TOPIC),
                           new_table_name(spark, "claim_messages"), path)


def approx_distinct_message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact messages and estimated distinct values per topic."""
    return sketches.approx_distinct_message_values(_messages(spark, tables_dir))


def approx_top_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of their topic, from a frequent-items sketch."""
    return sketches.approx_top_message_keys(_messages(spark, tables_dir))


def approx_message_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 value sizes per topic."""
    return sketches.approx_message_size_quantiles(_messages(spark, tables_dir))


def topic_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind in every partition of its topics."""
    return ops.topic_consumer_lag(table(spark, tables_dir, "consumer_offsets"), _messages(spark, tables_dir))


def streaming_sink_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the batches that the claim stream appended into a table of one row per claim."""
    return fold_sink(table(spark, tables_dir, "claim_state_batches"), new_table_name(spark, "claim_states"),
                     f"{job_dir(spark, 'streaming_sink_compaction')}/folded")


def claim_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status history of every claim, written to a warehouse table."""
    history = claim_ops.claim_status_history(_messages(spark, tables_dir), TOPIC)
    return table_overwrite(history, new_table_name(spark, "claim_status_history"), f"{job_dir(spark, 'claim_status_history')}/table")


def topic_rekey_by_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the claim topic as 'claims.by_claim', with each claim's messages in one partition in order."""
    folder = job_dir(spark, "topic_rekey_by_claim")
    return rekey_by_claim(_messages(spark, tables_dir), TOPIC, "claims.by_claim", f"{folder}/messages",
                          Journal(f"{folder}/journal"), f"{folder}/without_claim")
