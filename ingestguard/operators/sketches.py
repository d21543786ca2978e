"""Approximate summaries in one bounded-memory pass.

These run on mergeable sketches (HyperLogLog++ for distinct counts, a
quantile summary, a frequent-items sketch), which aggregate partially in
each task, so a hot key or a huge topic never gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestguard.sources.topics import distinct_facts

# Relative standard deviation of the distinct-count sketches: well inside a 5% error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_row_keys(cells: DataFrame) -> DataFrame:
    """Estimated distinct row keys per table, without an exact shuffle of the keys."""
    return cells.groupBy("table_name").agg(
        F.approx_count_distinct("row_key", DISTINCT_RSD).cast("double").alias("estimated_rows"))


def approx_distinct_message_values(messages: DataFrame) -> DataFrame:
    """Exact messages with a value and the estimated number of distinct values, per topic."""
    m = distinct_facts(messages.where(F.col("value").isNotNull()), F.xxhash64("value").alias("hash"))
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("hash", DISTINCT_RSD).cast("double").alias("estimated_values"))


def approx_message_size_quantiles(messages: DataFrame) -> DataFrame:
    """Exact message count and approximate p50, p90 and p99 value sizes per topic.

    Each quantile is a size that occurs in the topic, within a rank error of
    n / ``QUANTILE_ACCURACY``.
    """
    m = distinct_facts(messages.where(F.col("value").isNotNull()), F.octet_length("value").alias("size"))
    q = F.percentile_approx(F.col("size"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (m.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("topic", "messages",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def approx_top_message_keys(messages: DataFrame, min_share: float = 0.01,
                            tracked: int = 10_000) -> DataFrame:
    """Heavy message keys per topic from a frequent-items sketch.

    Keys are tracked as hex text (the sketch takes text, and hex keeps the
    bytes apart).  With ``tracked`` items a key's count is off by at most
    about n / ``tracked``, so every key at ``min_share`` of its topic is
    reported and none below half of it.  Null keys are left out of the
    sketch but count in the topic's total.
    """
    m = distinct_facts(messages, "key")
    k = max(int(2 / min_share), 1)
    sketch = F.call_function("approx_top_k", F.hex("key"), F.lit(k), F.lit(tracked))
    per_topic = m.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"), sketch.alias("_top"))
    items = per_topic.select("topic", "_total", F.explode("_top").alias("_item"))
    return (items.where(F.col("_item.item").isNotNull()
                        & (F.col("_item.count") >= F.lit(min_share * 0.75) * F.col("_total")))
            .select("topic", F.unhex("_item.item").alias("key"),
                    F.col("_item.count").cast("double").alias("estimated_messages")))
