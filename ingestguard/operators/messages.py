"""Checks and summaries over a message topic in the Kafka source layout.

Every operator first reduces the input to one row per message identity
(topic, partition, offset), because an archive may hold exported copies.
That is one shuffle on the identity, which spreads evenly whatever the keys
or values hold; the summaries after it aggregate partially in each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestguard.functions.text import utc_hour, with_json_document
from ingestguard.operators.ordinals import default_parallelism
from ingestguard.sources.topics import MESSAGE_ID, distinct_facts, distinct_messages

# Offsets are grouped into blocks of this many for per-partition scans;
# a block holds at most this many distinct offsets, so no window grows
# with the size of a topic partition.
OFFSET_BLOCK = 1 << 20


def duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Every key that occurs more than once: ``occurrences`` and ``repeats`` = occurrences - 1.

    Keys a, a, a, b give a with 3 and 2 and nothing for b.  Binary keys
    compare as bytes.  Counting aggregates partially in each task, so a key
    held by a third of the rows costs no more than any other.
    """
    return (df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .withColumn("repeats", F.col("occurrences") - 1))


def topic_partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, null values and keys."""
    m = distinct_facts(messages, F.col("value").isNull().alias("no_value"), F.col("key").isNull().alias("no_key"))
    return (m.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.sum(F.col("no_value").cast("bigint")).alias("null_values"),
                 F.sum(F.col("no_key").cast("bigint")).alias("null_keys"))
            .select("topic", "partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                    .alias("missing_offsets"),
                    "null_values", "null_keys"))


def _blocked(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))


def topic_offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every run of absent offsets strictly inside each topic partition.

    Gaps inside a block come from a window over that block; gaps between
    blocks from a window over one summary row per block.
    """
    offs = _blocked(distinct_facts(messages), block)
    inner = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    within = (offs.withColumn("_prev", F.lag("offset").over(inner))
              .where(F.col("offset") - F.col("_prev") > 1)
              .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                      (F.col("offset") - 1).alias("gap_end")))
    blocks = offs.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer = Window.partitionBy("topic", "partition").orderBy("_block")
    between = (blocks.withColumn("_prev_hi", F.lag("_hi").over(outer))
               .where(F.col("_lo") - F.col("_prev_hi") > 1)
               .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"),
                       (F.col("_lo") - 1).alias("gap_end")))
    return (within.unionByName(between)
            .withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1))


def out_of_order_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose timestamp is earlier than that of a message at a lower offset.

    ``prior_max`` is the greatest timestamp at lower offsets of the same
    partition: a running maximum inside each offset block, combined with the
    running maximum over the blocks before it.
    """
    m = _blocked(distinct_facts(messages, "timestamp"),
                 block)
    inner = (Window.partitionBy("topic", "partition", "_block").orderBy("offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    m = m.withColumn("_in_block", F.max("timestamp").over(inner))
    blocks = m.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    outer = (Window.partitionBy("topic", "partition").orderBy("_block")
             .rowsBetween(Window.unboundedPreceding, -1))
    before = blocks.select("topic", "partition", "_block",
                           F.max("_block_max").over(outer).alias("_before"))
    joined = m.join(before, ["topic", "partition", "_block"])
    prior = F.greatest(F.col("_in_block"), F.col("_before"))
    return (joined.withColumn("prior_max", prior)
            .where(F.col("timestamp") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp", "prior_max",
                    (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lag_us")))


def with_message_problem(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_obj`` (the parsed JSON object, if any) and ``problem`` (the first problem).

    Problems, first match wins: 'null_value', 'invalid_utf8', 'not_json'
    (not exactly one JSON value), 'not_object'.  Only valid UTF-8 text is
    parsed.
    """
    raw = F.col(value)
    valid = F.is_valid_utf8(raw.cast("string"))
    staged = messages.withColumn("_valid", valid)
    parsed = with_json_document(staged, F.when(F.col("_valid"), raw.cast("string")), "_obj", "_kind")
    problem = (F.when(raw.isNull(), "null_value")
               .when(~F.col("_valid"), "invalid_utf8")
               .when(F.col("_obj").isNull(), "not_json")
               .when(F.col("_kind") != "object", "not_object"))
    return (parsed.withColumn("problem", problem)
            .withColumn("_obj", F.when(F.col("problem").isNull(), F.col("_obj")))
            .drop("_valid", "_kind"))


def message_json_validation(messages: DataFrame) -> DataFrame:
    """Every message whose value is not a usable JSON object, with the reason.

    Values are judged where they are read, so only the reasons are shuffled.
    """
    judged = with_message_problem(messages.select(*MESSAGE_ID, "value")).select(*MESSAGE_ID, "problem")
    return distinct_messages(judged).where(F.col("problem").isNotNull())


def republished_messages(messages: DataFrame) -> DataFrame:
    """Message values published more than once to the same topic, with first and last time."""
    m = distinct_messages(messages).where(F.col("value").isNotNull())
    return (m.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") > 1))


def topic_compaction_by_key(messages: DataFrame) -> DataFrame:
    """What log compaction keeps: the last message per key in each partition.

    A last message with a null value is a deletion and leaves no row.
    """
    m = distinct_messages(messages).where(F.col("key").isNotNull())
    last = F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset"))
    return (m.groupBy("topic", "partition", "key").agg(last.alias("_last"))
            .where(F.col("_last.value").isNotNull())
            .select("topic", "partition", "key", "_last.offset", "_last.timestamp", "_last.value"))


def top_message_keys(messages: DataFrame, k: int = 10, spread: int | None = None) -> DataFrame:
    """The ``k`` heaviest keys per topic, ties broken by key bytes.

    Ranking runs in two steps so no task holds all keys of a topic: the top
    ``k`` of each of ``spread`` hash slices of the keys, then the top ``k``
    among those candidates.  The global top ``k`` are always candidates.
    ``share`` divides by all messages of the topic, null keys included.
    ``spread`` defaults to the session's parallelism (at least 64).
    """
    spread = spread or max(64, default_parallelism(messages))
    per_key = distinct_facts(messages, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_total"))
    counts = per_key.where(F.col("key").isNotNull())
    order = [F.col("messages").desc(), F.col("key").asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("key"), F.lit(spread)))
    local = Window.partitionBy("topic", "_slice").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "messages",
                    (F.col("messages") / F.col("_total")).alias("share")))


def key_partition_spread(messages: DataFrame) -> DataFrame:
    """Keys found in more than one partition of their topic.

    A producer key should always map to one partition; a key spread over
    several breaks per-key ordering and compaction.  Keyless messages are
    left out; keys compare as bytes.
    """
    per_partition = (distinct_facts(messages, "key").where(F.col("key").isNotNull())
                     .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n")))
    return (per_partition.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("messages"))
            .where(F.col("partitions") > 1))


def topic_hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages and value bytes per topic per UTC hour of message time."""
    return hourly_counts(distinct_facts(messages, "timestamp", F.octet_length("value").alias("size")), F.col("size"))


def hourly_counts(distinct: DataFrame, size: Column | None = None) -> DataFrame:
    """The counts of messages that are distinct already; ``size`` is the length of their values."""
    size = F.octet_length("value") if size is None else size
    return (distinct.groupBy("topic", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes")))


def topic_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each consumer group is behind in every partition of the topics it reads.

    A group's latest commit counts, also after a rewind.  Each message is
    counted under the greatest committed offset that it reaches, so messages
    shrink to a few counts per partition before they meet the groups.
    """
    at = ["topic", "partition"]
    latest = (commits.groupBy("consumer_group", *at)
              .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
              .select("consumer_group", *at, "_c.committed_offset", "_c.committed_at"))
    marks = latest.groupBy(*at).agg(F.collect_set("committed_offset").alias("_marks"))
    reached = F.array_max(F.filter("_marks", lambda m: m <= F.col("offset")))
    counts = (messages.select(*at, "offset").distinct().join(marks, at, "left")
              .groupBy(*at, reached.alias("reached"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("_last"))
              .groupBy(*at).agg(F.max("_last").alias("latest_offset"),
                                F.collect_list(F.struct("reached", "n")).alias("_counts")))
    places = marks.select(*at).unionByName(counts.select(*at)).distinct()
    unread = F.filter("_counts", lambda c: F.col("committed_offset").isNull() | (c["reached"] >= F.col("committed_offset")))
    return (latest.select("consumer_group", "topic").distinct().join(places, "topic")
            .join(latest, ["consumer_group", *at], "left").join(counts, at, "left")
            .select("consumer_group", *at, "committed_offset", "committed_at", "latest_offset",
                    (F.col("latest_offset") + 1 - F.col("committed_offset")).alias("lag"),
                    F.coalesce(F.aggregate(unread, F.lit(0).cast("bigint"), lambda s, c: s + c["n"]), F.lit(0))
                    .alias("unread_messages")))
