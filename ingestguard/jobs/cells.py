"""Jobs over ``claim_cells``, the cell export of the two wide-column claim tables.

``claims_ingest`` holds one cell ``cf:column`` per topic message;
``claims_by_field`` holds one cell per claim field under ``d`` plus
``m:source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestguard.jobs.common import job_dir, run_table, table, work_database
from ingestguard.operators import cells as ops
from ingestguard.operators import sketches
from ingestguard.plans import checks, field_sync, loads
from ingestguard.sources.wide_column import ensure_wide_column_table

BY_FIELD = "claims_by_field"


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "claim_cells")


def wide_column_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: row count, repeated decoded keys, empty cells and a verdict."""
    return checks.wide_column_validate(_cells(spark, tables_dir))


def wide_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row key of 'claims_by_field' with its current cells."""
    return ops.wide_column_scan(_cells(spark, tables_dir), BY_FIELD).select("row_key", "cells")


def explode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per current cell of 'claims_by_field'."""
    return ops.current_cells_text(_cells(spark, tables_dir), BY_FIELD).select(
        "row_key", "row_key_text", "family", "qualifier", "value")


def wide_column_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty rows per table."""
    return ops.wide_column_row_count(_cells(spark, tables_dir))


def empty_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or zero-length current cells of 'claims_by_field' with their row numbers."""
    return ops.empty_cells(_cells(spark, tables_dir), BY_FIELD)


def scan_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan-order row numbers of 'claims_by_field'."""
    return ops.scan_ordinal(_cells(spark, tables_dir), BY_FIELD)


def decoded_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-key texts shared by several raw keys, per table."""
    return ops.decoded_key_collisions(_cells(spark, tables_dir))


def cell_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with several versions and their current version."""
    return ops.cell_version_counts(_cells(spark, tables_dir))


def qualifier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null, empty, blank and 'null' cells per table and column."""
    return ops.qualifier_profile(_cells(spark, tables_dir))


def claim_field_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per claim of 'claims_by_field' with a text column per field."""
    return ops.claim_field_pivot(_cells(spark, tables_dir), BY_FIELD)


def approx_distinct_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct row keys per table."""
    return sketches.approx_distinct_row_keys(_cells(spark, tables_dir))


def wide_column_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current rows of every table to a folder partitioned by table."""
    folder = f"{job_dir(spark, 'wide_column_snapshot_export')}/export"
    return loads.wide_column_snapshot_export(_cells(spark, tables_dir), folder)


def topic_store_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does 'claims_ingest' hold one row per message of 'claims.ingest' with a value?"""
    return checks.topic_store_count_check(table(spark, tables_dir, "claim_messages"),
                                          _cells(spark, tables_dir))


def unstored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of 'claims.ingest' whose text was never stored in 'claims_ingest'."""
    return checks.unstored_messages(table(spark, tables_dir, "claim_messages"),
                                    _cells(spark, tables_dir))


def cell_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact every wide-column table to the current version of each cell."""
    folder = f"{job_dir(spark, 'cell_table_compaction')}/compacted"
    return loads.cell_table_compaction(_cells(spark, tables_dir), folder)


def claim_fields_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the fields of 'claims_by_field' in line with the claims topic, and list what was written or cleared.

    The landed cells stay as they are; new versions go to a table of this run.
    """
    folder = job_dir(spark, "claim_fields_sync")
    name = ensure_wide_column_table(spark, run_table("claim_fields", folder), f"{folder}/cells", work_database(spark), ("d",))
    return field_sync.sync_claim_fields(table(spark, tables_dir, "claim_messages"), _cells(spark, tables_dir), name, table=BY_FIELD)
