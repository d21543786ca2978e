"""Load checks that return one-row reports.

A report is a DataFrame, so it can be stored, queried or turned into a
failure with ``assert_passed``.  Row counts are taken in one pass over the
union of both sides (each task counts its rows and the partial counts are
summed), so no join of the two sides is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.functions.text import text_digest, utf8_text
from ingestguard.operators.cells import current_cells, is_empty_value, table_cells
from ingestguard.operators.transforms import filter_above_key
from ingestguard.sources.topics import distinct_facts, topic_scan

REPORT_COLUMNS = ["source_count", "target_count", "difference", "passed"]


class LoadCheckFailed(AssertionError):
    """A check whose report did not pass."""


def assert_passed(report: DataFrame) -> DataFrame:
    """Raise ``LoadCheckFailed`` if any row of a report has ``passed`` false; return the report."""
    failed = report.where(~F.col("passed"))
    if number := failed.count():
        raise LoadCheckFailed(f"{number} rows of the report did not pass, such as {failed.first().asDict()}")
    return report


def count_report(source: DataFrame, target: DataFrame) -> DataFrame:
    """``source_count, target_count, difference, passed``: equal row counts pass.

    Contents are not compared, so a lost row and an extra row cancel out,
    and two empty tables pass.  Only row counts are read, so the scans read
    no column data.
    """
    s = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    sums = s.unionByName(t).agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_count"),
                                F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_count"))
    return (sums.withColumn("difference", F.col("source_count") - F.col("target_count"))
            .withColumn("passed", F.col("difference") == 0))


def _finish(report: DataFrame, fail: bool) -> DataFrame:
    return assert_passed(report) if fail else report


def full_load_count_check(source: DataFrame, target: DataFrame, fail: bool = False) -> DataFrame:
    """Does the target hold as many rows as the source after a full load?"""
    return _finish(count_report(source, target), fail)


def incremental_count_check(source: DataFrame, target: DataFrame, key: str, threshold,
                            fail: bool = False) -> DataFrame:
    """The count check on the increment ``key > threshold`` of both sides.

    The same predicate filters both sides and reaches both scans; nothing
    is loaded.
    """
    return _finish(count_report(filter_above_key(source, key, threshold),
                                filter_above_key(target, key, threshold)), fail)


def row_count(df: DataFrame) -> DataFrame:
    """Exact row count as a one-row ``count`` column, repeated and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def filtered_count(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Rows satisfying ``predicate`` (all rows when None) as a one-row ``count``.

    A null predicate result does not count.
    """
    return row_count(df if predicate is None else df.where(predicate))


def filtered_count_sql(spark, table: str, key: str, threshold) -> DataFrame:
    """``filtered_count`` written in SQL with the table and value bound as parameters."""
    return spark.sql(f"SELECT COUNT(*) AS count FROM IDENTIFIER(:t) WHERE `{key}` > :v",
                     args={"t": table, "v": threshold})


def topic_store_count_check(messages: DataFrame, cells: DataFrame,
                            topic: str = "claims.ingest", table: str = "claims_ingest") -> DataFrame:
    """Does the ingest table hold one row per message of its topic with a value?"""
    source = distinct_facts(messages.where((F.col("topic") == topic) & F.col("value").isNotNull()))
    target = table_cells(cells, table).select("row_key").distinct()
    return count_report(source, target)


def wide_column_validate(cells: DataFrame, fail: bool = False) -> DataFrame:
    """Per table: rows, repeated decoded row keys and empty current cells, with a verdict.

    ``duplicate_keys`` adds n - 1 for each row-key text shared by n distinct
    raw keys, which is the number of distinct raw keys minus the number of
    distinct texts.  No cell can fail the scan: bytes are decoded with
    replacement.  Current versions are found per cell before anything is
    grouped by row, so a row with a third of all cells is spread over many
    tasks and only its partial counts meet.
    """
    cur = current_cells(cells.withColumn("value", is_empty_value(F.col("value"))))  # no value itself is moved
    rows = cur.groupBy("table_name", "row_key").agg(F.sum(F.col("value").cast("bigint")).alias("_empty"))
    texts = rows.groupBy("table_name", utf8_text("row_key").alias("_text")).agg(
        F.count(F.lit(1)).alias("_keys"), F.sum("_empty").alias("_empty"))
    report = (texts.groupBy("table_name")
              .agg(F.sum("_keys").alias("row_count"), F.sum(F.col("_keys") - 1).alias("duplicate_keys"),
                   F.sum("_empty").alias("empty_cells"))
              .withColumn("passed", (F.col("duplicate_keys") == 0) & (F.col("empty_cells") == 0)))
    return _finish(report, fail)


def defect_report(differences: dict[tuple[str, str], DataFrame], listings: dict[tuple[str, str], DataFrame],
                  tables: DataFrame) -> DataFrame:
    """``check_name, subject, defects, passed`` of many checks, which are keyed by name and subject.

    Count reports have the size of their difference as defects, listings of
    faulty rows their number of rows, and each table of a
    ``wide_column_validate`` report its repeated keys and empty cells.
    """
    def named(name: str, subject: str) -> list[Column]:
        return [F.lit(name).alias("check_name"), F.lit(subject).alias("subject")]

    report = tables.select(F.lit("wide_column_validate").alias("check_name"), F.col("table_name").alias("subject"),
                           (F.col("duplicate_keys") + F.col("empty_cells")).alias("defects"))
    for key, found in differences.items():
        report = report.unionByName(found.select(*named(*key), F.abs("difference").alias("defects")))
    for key, found in listings.items():
        report = report.unionByName(found.agg(F.count(F.lit(1)).alias("defects")).select(*named(*key), "defects"))
    return report.withColumn("passed", F.col("defects") == 0)


__all__ = ["LoadCheckFailed", "defect_report", "assert_passed", "count_report", "full_load_count_check",
           "incremental_count_check", "row_count", "filtered_count", "filtered_count_sql",
           "topic_store_count_check", "unstored_messages", "wide_column_validate"]


def unstored_messages(messages: DataFrame, cells: DataFrame, topic: str = "claims.ingest",
                      table: str = "claims_ingest", family: bytes = b"cf",
                      qualifier: bytes = b"column") -> DataFrame:
    """Messages of ``topic`` whose text matches no stored current value of ``table``.

    Both sides are decoded as UTF-8 with replacement and compared by digests
    of the whole texts, so that no task has to sort or hold the texts
    themselves.  Stored digests are made distinct before the anti-join, so
    repeated values cost nothing extra; a hot message text is split by the
    adaptive skew handling of the join.
    """
    digest = text_digest(utf8_text("value"))
    texts = topic_scan(messages.select("topic", "partition", "offset", "timestamp", digest.alias("text")),
                       topic).where(F.col("text").isNotNull())
    stored_cells = table_cells(cells, table).where(
        (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    stored = (current_cells(stored_cells.withColumn("value", digest)).where(F.col("value").isNotNull())
              .select(F.col("value").alias("text")).distinct())
    return texts.join(stored, "text", "left_anti").select("partition", "offset", "timestamp")
