"""Jobs over the person table ``people`` and its warehouse copy ``people_warehouse``.

``people`` is the system of record; ``people_warehouse`` is its copy as
loaded, registered in the catalog so that checks read it by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestguard.jobs.common import catalog_table, job_dir, new_table_name, table
from ingestguard.operators import people as ops
from ingestguard.operators.messages import duplicate_keys
from ingestguard.operators.transforms import (
    filter_above_key as keep_above,
    preview as preview_rows,
    rename_with_suffix as rename,
    rows_to_json as encode_rows,
)
from ingestguard.plans import checks, loads
from ingestguard.sources.catalog import catalog_table_scan as scan_catalog
from ingestguard.sources.catalog import table_overwrite as overwrite
from ingestguard.sources.catalog import table_replace
from ingestguard.sources.jdbc import balanced_ranges, range_rows
from ingestguard.sources.topics import topic_publish as publish

KEY = "people_id"
# The key threshold of incremental loads.
THRESHOLD = 14
# The snapshots of the source table and the days they were taken, oldest first.
SNAPSHOTS = {"people_previous": dt.date(2026, 6, 15), "people": dt.date(2026, 7, 1)}


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "people")


def _warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_catalog(spark, catalog_table(spark, tables_dir, "people_warehouse"))


def full_load_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the warehouse copy hold as many rows as ``people`` after a full load?

    The source keeps its own schema, renamed with suffix ``_new`` (which
    cannot change a count); the target is read by its catalog name.
    """
    source = rename(_people(spark, tables_dir), "_new")
    return checks.full_load_count_check(source, _warehouse(spark, tables_dir))


def incremental_load_count_check(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The count check above a threshold of ``people_id`` on both sides; the predicate reaches both scans."""
    return checks.incremental_count_check(_people(spark, tables_dir), _warehouse(spark, tables_dir),
                                          KEY, threshold)


def full_load_and_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a warehouse table with a full snapshot of ``people`` and verify its count."""
    name = new_table_name(spark, "people_full_load")
    return loads.full_load_and_verify(_people(spark, tables_dir), name,
                                      f"{job_dir(spark, 'full_load_and_verify')}/table")


def _staged_warehouse(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    """A writable copy of the warehouse table for a job that changes it."""
    name = new_table_name(spark, "people_warehouse")
    path = f"{job_dir(spark, job)}/people_warehouse"
    overwrite(_warehouse(spark, tables_dir), name, path)
    return name, path


def incremental_load_above_threshold(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Append the ``people`` rows above the threshold that the warehouse still lacks.

    Returns the appended rows, each with this run's ``load_id`` and date.  The
    count report above the threshold is stored beside the table.
    """
    name, path = _staged_warehouse(spark, tables_dir, "incremental_load_above_threshold")
    appended, report = loads.incremental_load_above_threshold(
        _people(spark, tables_dir), name, KEY, threshold)
    report.write.parquet(f"{path}_report")
    return appended


def people_key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing from, extra in, or repeated in the warehouse copy."""
    return ops.key_reconciliation(_people(spark, tables_dir), _warehouse(spark, tables_dir), KEY)


def count_check_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and warehouse counts per UTC month of ``created_at``."""
    return ops.counts_by_month(_people(spark, tables_dir), _warehouse(spark, tables_dir))


def people_content_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows whose values drifted from the source row of the same key."""
    return ops.content_diff(_people(spark, tables_dir), _warehouse(spark, tables_dir), KEY)


def warehouse_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys occurring more than once in the warehouse copy (null keys left out)."""
    wh = _warehouse(spark, tables_dir).where(F.col(KEY).isNotNull())
    return duplicate_keys(wh, [KEY])


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and zero-length strings in every column of both tables."""
    return ops.null_profile(_people(spark, tables_dir), "people").unionByName(
        ops.null_profile(_warehouse(spark, tables_dir), "people_warehouse"))


def people_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``people`` into a copy of the warehouse table and write it in its place."""
    name, path = _staged_warehouse(spark, tables_dir, "people_upsert_merge")
    return loads.people_upsert_merge(_people(spark, tables_dir), name, f"{path}_merged")


def warehouse_current_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per key of the warehouse copy, with its number of copies."""
    return ops.current_rows(_warehouse(spark, tables_dir), KEY)


def warehouse_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse load batch: rows, null keys and how many days late the rows landed."""
    return ops.load_lag(_warehouse(spark, tables_dir), KEY)


def jdbc_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``people`` table with its own schema.

    The landed extract stands in for the database here; against a live
    database use ``ingestguard.sources.jdbc.jdbc_table_scan`` with a
    ``RangeSplit`` to read key ranges in parallel.
    """
    return _people(spark, tables_dir)


def jdbc_query_scan(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The ``people`` rows with ``people_id > 14``, the predicate evaluated by the source.

    Over JDBC the ``where`` is sent to the database; over the landed
    extract it is pushed into the Parquet scan.
    """
    return keep_above(_people(spark, tables_dir), KEY, threshold)


def catalog_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the warehouse copy, read by its qualified catalog name."""
    return _warehouse(spark, tables_dir)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace an external warehouse table with a full snapshot of ``people``."""
    name = new_table_name(spark, "people_snapshot")
    return overwrite(_people(spark, tables_dir), name, f"{job_dir(spark, 'table_overwrite')}/table")


def rename_with_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``people`` with suffix ``_new`` on every column name."""
    return rename(_people(spark, tables_dir), "_new")


def filter_above_key(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The warehouse rows with ``people_id > 14``, repeated rows kept."""
    return keep_above(_warehouse(spark, tables_dir), KEY, threshold)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count of the warehouse copy."""
    return checks.row_count(_warehouse(spark, tables_dir))


def filtered_count(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Rows of the warehouse table, read by catalog name, with ``people_id > 14``.

    ``checks.filtered_count_sql`` gives the same count through SQL with the
    table and threshold bound as parameters.
    """
    return checks.filtered_count(_warehouse(spark, tables_dir), F.col(KEY) > F.lit(threshold))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 ``people`` rows with the smallest keys."""
    return preview_rows(_people(spark, tables_dir), 20, [KEY])


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``people`` row as one JSON message text, with its key alongside."""
    return encode_rows(_people(spark, tables_dir), carry=[KEY])


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the JSON text of every ``people`` row to topic 'people.snapshot'."""
    values = encode_rows(_people(spark, tables_dir)).select("value")
    return publish(values, f"{job_dir(spark, 'topic_publish')}/messages", "people.snapshot")


def people_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People inserted, updated and deleted since the earlier snapshot, written to a table."""
    changes = ops.change_capture(table(spark, tables_dir, "people_previous"), _people(spark, tables_dir))
    return overwrite(changes, new_table_name(spark, "people_changes"), f"{job_dir(spark, 'people_change_capture')}/table")


def people_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dated history of every person, from the earlier snapshot and then the later one."""
    name, folder = new_table_name(spark, "people_history"), job_dir(spark, "people_history_load")
    for snapshot, day in SNAPSHOTS.items():
        history = loads.people_history_load(table(spark, tables_dir, snapshot), day, name, f"{folder}/{day}")
    return history


def claims_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with their person's details, and apart from them the claims whose person is missing."""
    return loads.claims_warehouse_load(
        table(spark, tables_dir, "claim_messages"), _warehouse(spark, tables_dir),
        new_table_name(spark, "claims"), new_table_name(spark, "claims_waiting"), job_dir(spark, "claims_warehouse_load"))


def jdbc_balanced_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Key ranges of near-equal row counts for a parallel read of the warehouse copy, each with its rows."""
    warehouse = _warehouse(spark, tables_dir)
    return range_rows(warehouse, balanced_ranges(warehouse.select(KEY), KEY, ranges))


def people_watermark_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse after loading the earlier snapshot and then only what changed since."""
    name, folder = new_table_name(spark, "people_loaded"), job_dir(spark, "people_watermark_load")
    for snapshot in SNAPSHOTS:
        loaded = loads.watermark_load(table(spark, tables_dir, snapshot), name, f"{name}_marks", f"{folder}/{snapshot}")
    return loaded


def warehouse_safe_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer the warehouse copy and then the source as the new content of a live table; wrong counts are refused."""
    name, folder = new_table_name(spark, "people_live"), job_dir(spark, "warehouse_safe_publish")
    table_replace(table(spark, tables_dir, "people_previous"), name, f"{folder}/0")
    people = _people(spark, tables_dir)
    copies = [_warehouse(spark, tables_dir).drop("load_id", "load_date"), people]
    reports = [loads.publish_checked(copy, people, name, f"{folder}/{i}").select(F.lit(i).alias("release"), "*")
               for i, copy in enumerate(copies, 1)]
    return reports[0].unionByName(reports[1])


def people_range_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People missing, extra, repeated or changed in the warehouse copy, found through checksums of key ranges."""
    return ops.range_differences(_people(spark, tables_dir), _warehouse(spark, tables_dir), KEY)
