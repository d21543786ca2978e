"""Row-wise operators: renames, filters, JSON encoding and message keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.functions.text import java_string_hash, utf8_text
from ingestguard.sources.topics import distinct_facts, distinct_messages

# Keep timestamps to the microsecond; Spark's default text stops at milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "dateFormat": "yyyy-MM-dd"}


def rename_with_suffix(df: DataFrame, suffix: str = "_new") -> DataFrame:
    """Append ``suffix`` to every column name, keeping order and values.

    All names change at once, so columns ``a`` and ``a_new`` become
    ``a_new`` and ``a_new_new`` (renaming one by one could clash).
    """
    return df.toDF(*[c + suffix for c in df.columns])


def filter_above_key(df: DataFrame, key: str, threshold) -> DataFrame:
    """Rows whose key is strictly above ``threshold``; equal and null keys drop out.

    The comparison is one ``Column`` predicate, so it is pushed into the scan
    of Parquet files or into the query sent to a database.
    """
    return df.where(key_above(key, threshold))


def key_above(key: str, threshold) -> Column:
    return F.col(key) > F.lit(threshold)


def rows_to_json(df: DataFrame, carry: Sequence[str] = (), options: dict | None = None) -> DataFrame:
    """One JSON object text per row, in column order, with null columns left out.

    Columns named in ``carry`` are kept next to ``value`` to identify the row.
    Dates read 'YYYY-MM-DD' and timestamps are ISO-8601 instants to the
    microsecond.
    """
    opts = dict(JSON_OPTIONS, **(options or {}))
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("value")
    return df.select(*[F.col(c) for c in carry], value)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message bytes as text, one row per message identity, never failing on bad bytes."""
    return distinct_messages(messages).select(
        "topic", "partition", "offset", utf8_text("value").alias("message"))


def message_millis(ts: Column | str = "timestamp") -> Column:
    """Whole milliseconds since the epoch of a timestamp, truncated."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def row_key_text(millis: Column, text: Column, *suffix: Column) -> Column:
    """'<millis>-<string hash>[-<suffix>...]'; a negative hash gives two dashes."""
    parts = [millis.cast("string"), java_string_hash(text).cast("string")]
    parts += [s.cast("string") for s in suffix]
    return F.when(text.isNotNull(), F.concat_ws("-", *parts))


def message_row_key(messages: DataFrame) -> DataFrame:
    """The wide-column row key '<epoch millis>-<string hash>' of every message."""
    text = utf8_text("value")
    return distinct_facts(messages, java_string_hash(text).alias("hash"),
                          row_key_text(message_millis("timestamp"), text).alias("row_key"))


def cells_from_messages(messages: DataFrame, family: str = "cf", qualifier: str = "column") -> DataFrame:
    """One wide-column cell per message with a value, keyed so that storing is idempotent.

    The key '<millis>-<hash>-<partition>-<offset>' names the message's place
    in the topic, so two messages never share a key and a rerun yields the
    same cells.  The cell holds the message text as UTF-8, at ``ts`` = millis.
    """
    text = utf8_text("value")
    millis = message_millis("timestamp")
    return (messages.where(F.col("value").isNotNull())
            .select(
                F.encode(row_key_text(millis, text, F.col("partition"), F.col("offset")),
                         "UTF-8").alias("row_key"),
                F.lit(family.encode("utf-8")).alias("family"),
                F.lit(qualifier.encode("utf-8")).alias("qualifier"),
                millis.alias("ts"),
                F.lit(1).cast("bigint").alias("seq"),
                F.encode(text, "UTF-8").alias("value")))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows for a person to inspect, in a repeatable order.

    Spark keeps the top ``n`` of each task and merges them, so no task holds
    more than ``n`` rows.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
