"""Scans and checks of wide-column tables in the cell layout.

Cell frames carry ``table_name`` so that one export can hold several
tables; every operator keeps tables apart.  A cell's current version is
the one with the greatest ``(ts, seq)``; exported copies of a version are
identical and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.functions.text import utf8_text
from ingestguard.operators.ordinals import with_ordinal

CELL = ["table_name", "row_key", "family", "qualifier"]
ROW = ["table_name", "row_key"]


def version() -> Column:
    """The order of a cell's versions: ts, then seq."""
    return F.struct("ts", "seq")


def table_cells(cells: DataFrame, table: str | None) -> DataFrame:
    """The cells of one table (all tables when ``table`` is None); the filter reaches the scan."""
    return cells if table is None else cells.where(F.col("table_name") == F.lit(table))


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with its current value, ``ts`` and ``seq``; versions are reduced before they are shuffled."""
    latest = F.max_by(F.struct("ts", "seq", "value"), version())
    return (cells.groupBy(*CELL).agg(latest.alias("_cur"))
            .select(*CELL, "_cur.ts", "_cur.seq", "_cur.value"))


def compact_cells(cells: DataFrame) -> DataFrame:
    """Only the current version of every cell, in the cell layout (with ``table_name``).

    This is what a major compaction that keeps one version leaves: older
    versions and exported copies are gone, and a cell whose current value
    is null keeps that null version.
    """
    return current_cells(cells).select("table_name", "row_key", "family", "qualifier",
                                       "ts", "seq", "value")


def _sorted_cells() -> Column:
    return F.array_sort(F.collect_list(F.struct("family", "qualifier", "value")))


def wide_column_scan(cells: DataFrame, table: str | None = None) -> DataFrame:
    """One row per row key with the current version of each cell.

    Cells are sorted by family, then qualifier, as unsigned bytes; a null
    current value stays null.  Output: ``table_name, row_key, cells``.
    """
    cur = current_cells(table_cells(cells, table))
    return cur.groupBy(*ROW).agg(_sorted_cells().alias("cells"))


def explode_cells(rows: DataFrame) -> DataFrame:
    """Flatten scanned rows into one text row per cell, decoding every field as UTF-8.

    The raw key is kept next to its text.  Decoding never fails: each
    maximal invalid byte sequence becomes U+FFFD.
    """
    keep = [c for c in ("table_name",) if c in rows.columns]
    flat = rows.select(*keep, "row_key", F.inline("cells"))
    return flat.select(*keep, "row_key", utf8_text("row_key").alias("row_key_text"),
                       utf8_text("family").alias("family"),
                       utf8_text("qualifier").alias("qualifier"),
                       utf8_text("value").alias("value"))


def current_cells_text(cells: DataFrame, table: str | None = None) -> DataFrame:
    """``explode_cells`` of ``wide_column_scan``, computed straight from current cells.

    Flattening the scan gives back its current cells, so this skips the
    regrouping by row and saves a shuffle.
    """
    cur = current_cells(table_cells(cells, table))
    return cur.select("table_name", "row_key", utf8_text("row_key").alias("row_key_text"),
                      utf8_text("family").alias("family"),
                      utf8_text("qualifier").alias("qualifier"),
                      utf8_text("value").alias("value"))


def wide_column_row_count(cells: DataFrame) -> DataFrame:
    """Non-empty rows per table: distinct row keys having at least one cell."""
    keys = cells.select(*ROW).distinct()
    return keys.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def scan_ordinal(cells: DataFrame, table: str | None = None) -> DataFrame:
    """Number the rows of a table from 1 in scan order (row keys as unsigned bytes).

    A shorter key that is a prefix of another comes first, so '10' precedes
    '9'.  Rows with no cell are not numbered.
    """
    keys = table_cells(cells, table).select("row_key").distinct()
    return with_ordinal(keys, ["row_key"], name="row_number")


def is_empty_value(value: Column) -> Column:
    """A stored value that is null or zero-length; white space and 'null' are values."""
    return value.isNull() | (F.octet_length(value) == 0)


def empty_cells(cells: DataFrame, table: str | None = None) -> DataFrame:
    """Every current cell whose value is null or zero-length, citing its row's scan number."""
    scoped = table_cells(cells, table)
    cur = current_cells(scoped).where(is_empty_value(F.col("value")))
    numbers = scan_ordinal(scoped)
    return (cur.join(numbers, "row_key")
            .select("row_number", "row_key", utf8_text("family").alias("family"),
                    utf8_text("qualifier").alias("qualifier")))


def decoded_key_collisions(cells: DataFrame) -> DataFrame:
    """Decoded row-key texts shared by two or more distinct raw keys, per table."""
    keys = cells.select(*ROW).distinct().withColumn("row_key_text", utf8_text("row_key"))
    return (keys.groupBy("table_name", "row_key_text")
            .agg(F.count(F.lit(1)).alias("raw_keys"))
            .where(F.col("raw_keys") > 1)
            .withColumn("repeats", F.col("raw_keys") - 1))


def cell_version_counts(cells: DataFrame) -> DataFrame:
    """Cells holding two or more distinct versions, with the current one."""
    versions = cells.dropDuplicates([*CELL, "ts", "seq"])
    latest = F.max_by(F.struct("ts", "seq", "value"), version())
    return (versions.groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("versions"), latest.alias("_cur"))
            .where(F.col("versions") > 1)
            .select(*CELL, "versions", F.col("_cur.ts").alias("current_ts"),
                    F.col("_cur.seq").alias("current_seq"),
                    F.col("_cur.value").alias("current_value")))


# Bytes of the text 'null'.
NULL_TEXT = b"null"


def qualifier_profile(cells: DataFrame) -> DataFrame:
    """Per table and decoded column: rows having it and its null, empty, blank and 'null' cells."""
    cur = current_cells(cells)
    text = utf8_text("value")
    flags = cur.select(
        "table_name", "row_key",
        utf8_text("family").alias("family"), utf8_text("qualifier").alias("qualifier"),
        F.col("value").isNull().cast("bigint").alias("n_null"),
        (F.octet_length("value") == 0).cast("bigint").alias("n_empty"),
        ((F.octet_length("value") > 0) & text.rlike(r"^\p{IsWhite_Space}+$"))
        .cast("bigint").alias("n_blank"),
        (F.col("value") == F.lit(NULL_TEXT)).cast("bigint").alias("n_null_text"))
    per_row = flags.groupBy("table_name", "family", "qualifier", "row_key").agg(
        *[F.sum(c).alias(c) for c in ("n_null", "n_empty", "n_blank", "n_null_text")])
    return per_row.groupBy("table_name", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("n_null"), F.lit(0)).alias("null_cells"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).alias("empty_cells"),
        F.coalesce(F.sum("n_blank"), F.lit(0)).alias("blank_cells"),
        F.coalesce(F.sum("n_null_text"), F.lit(0)).alias("null_text_cells"))


# The claim fields stored under family 'd', in output order, and the metadata column m:source.
CLAIM_FIELDS = ["policy_no", "people_id", "claim_date", "incident_type", "amount",
                "currency", "status", "adjuster"]


def pivot_current(cells: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """One row per row key with the current value of each named cell as a column.

    ``columns`` lists ``(output name, family, qualifier)``.  Each value is
    the one of the greatest ``(ts, seq)`` among that cell's versions, found
    in the same grouping by row key, so the pivot needs a single shuffle.
    """
    aggs = []
    for name, family, qualifier in columns:
        hit = (F.col("family") == F.lit(family.encode())) & \
              (F.col("qualifier") == F.lit(qualifier.encode()))
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, version())).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def claim_field_pivot(cells: DataFrame, table: str = "claims_by_field") -> DataFrame:
    """The per-field claim table as one typed-as-text row per claim.

    Each column is the current value of ``d:<column>`` (``source`` is
    ``m:source``) decoded as UTF-8; an absent cell or a null current value
    gives null, and an empty value the empty string.
    """
    columns = [(f, "d", f) for f in CLAIM_FIELDS] + [("source", "m", "source")]
    wide = pivot_current(table_cells(cells, table), columns)
    return wide.select("row_key", utf8_text("row_key").alias("row_key_text"),
                       *[utf8_text(name).alias(name) for name, _, _ in columns])
