"""Reconcile a source table with its warehouse copy, key by key and value by value.

The warehouse copy may hold missing, repeated, stale and orphaned rows.
Every operator aggregates per key with partial aggregation before any
shuffle, so a key with many copies costs no more than one with a few.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestguard.functions.text import utc_date, utc_month

# Columns of the source person table, in order.
PEOPLE_COLUMNS = ["people_id", "first_name", "last_name", "email", "phone", "birth_date",
                  "city", "country_code", "policy_no", "created_at", "updated_at"]
LOAD_COLUMNS = ["load_id", "load_date"]


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def key_reconciliation(source: DataFrame, target: DataFrame, key: str = "people_id") -> DataFrame:
    """Every key missing from, extra in, or repeated in the target, with row counts.

    issue: 'missing' (source only), 'extra' (target only), 'repeated' (both,
    two or more target rows).  Target rows with a null key give one
    'null_key' row.  Keys that match once on both sides are absent.
    """
    s = key_counts(source.where(F.col(key).isNotNull()), key, "source_rows")
    t = key_counts(target, key, "target_rows")
    both = s.join(t.where(F.col(key).isNotNull()), key, "full_outer").select(
        key, F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"))
    issue = (F.when(F.col("target_rows") == 0, "missing")
             .when(F.col("source_rows") == 0, "extra")
             .when(F.col("target_rows") > 1, "repeated"))
    keyed = both.withColumn("issue", issue).where(F.col("issue").isNotNull())
    nulls = t.where(F.col(key).isNull()).select(
        key, F.lit("null_key").alias("issue"), F.lit(0).cast("bigint").alias("source_rows"),
        "target_rows")
    cols = [key, "issue", "source_rows", "target_rows"]
    return keyed.select(*cols).unionByName(nulls.select(*cols))


def counts_by_month(source: DataFrame, target: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Source and target row counts per UTC calendar month of ``ts_col``."""
    s = source.select(utc_month(ts_col).alias("month"), F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(utc_month(ts_col).alias("month"), F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    return (s.unionByName(t).groupBy("month")
            .agg(F.sum("_s").cast("bigint").alias("source_count"),
                 F.sum("_t").cast("bigint").alias("target_count"))
            .withColumn("difference", F.col("source_count") - F.col("target_count"))
            .withColumn("passed", F.col("difference") == 0))


def content_diff(source: DataFrame, target: DataFrame, key: str = "people_id",
                 columns: Sequence[str] = PEOPLE_COLUMNS) -> DataFrame:
    """Keys whose target rows differ from the source row in at least one column.

    Values are equal when both are null or both are identical (text exactly,
    case and spaces included).  ``differing_columns`` lists each differing
    column once, sorted.  Identical target copies are counted together
    before the join, so repeated rows do not multiply the work.
    """
    compared = sorted(c for c in columns if c != key)
    versions = (target.where(F.col(key).isNotNull())
                .groupBy(key, *compared).agg(F.count(F.lit(1)).alias("_copies")))
    src = source.select(key, *[F.col(c).alias("_s_" + c) for c in compared])
    joined = versions.join(src, key)
    flags = [(~F.col(c).eqNullSafe(F.col("_s_" + c))).alias("_d_" + c) for c in compared]
    per_key = joined.select(key, "_copies", *flags).groupBy(key).agg(
        F.sum("_copies").alias("target_rows"),
        *[F.max("_d_" + c).alias("_d_" + c) for c in compared])
    names = F.filter(F.array(*[F.when(F.col("_d_" + c), F.lit(c)) for c in compared]),
                     lambda x: x.isNotNull())
    return (per_key.select(key, names.alias("differing_columns"), "target_rows")
            .where(F.size("differing_columns") > 0))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and zero-length strings of every column, in one pass over the table."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.sum(F.col(c).isNull().cast("bigint")).alias(f"_n{i}"))
        empty = (F.col(c) == F.lit("")).cast("bigint") if c in string_cols else F.lit(0)
        aggs.append(F.coalesce(F.sum(empty), F.lit(0)).cast("bigint").alias(f"_e{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias("null_count"),
                        F.col(f"_e{i}").alias("empty_count"))
               for i, c in enumerate(df.columns)]
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                       F.inline(F.array(*entries))).select(
        "table_name", "column_name", "rows", "null_count", "empty_count")


def _preference(columns: Sequence[str], load_columns: Sequence[str]) -> Column:
    """An order in which the smallest value is the preferred copy of a key.

    Greatest updated_at, then load_id, then load_date (a null ranks below
    any value), then the smallest row over ``columns`` (nulls first, text by
    code point, which is the byte order Spark compares text in).
    """
    far = F.lit(1 << 62)
    rank = [F.coalesce(-F.unix_micros("updated_at"), far).alias("_r1")]
    if "load_id" in load_columns:
        rank.append(F.coalesce(-F.col("load_id"), far).alias("_r2"))
    if "load_date" in load_columns:
        rank.append(F.coalesce(-F.unix_date("load_date"), far).alias("_r3"))
    return F.struct(*rank, *[F.col(c) for c in columns], *[F.col(c) for c in load_columns])


def current_rows(warehouse: DataFrame, key: str = "people_id",
                 columns: Sequence[str] = PEOPLE_COLUMNS) -> DataFrame:
    """One current copy per key of the warehouse, with how many copies it had.

    The preferred copy is found with a ``min`` over a ranking struct, which
    aggregates partially in each task.
    """
    cols = list(columns)
    loads = [c for c in LOAD_COLUMNS if c in warehouse.columns]
    best = (warehouse.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(_preference(cols, loads)).alias("_best"), F.count(F.lit(1)).alias("copies")))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols],
                       *[F.col(f"_best.{c}").alias(c) for c in loads], "copies")


def upsert_merge(source: DataFrame, warehouse: DataFrame, key: str = "people_id",
                 columns: Sequence[str] = PEOPLE_COLUMNS) -> DataFrame:
    """The warehouse after merging the source in by key.

    A key the source has carries the source values (origin 'source');
    a key only the warehouse has keeps its current copy (origin 'target').
    Warehouse rows with a null key are dropped.  Merging the result again
    with the same source gives the same rows.
    """
    cols = list(columns)
    src = source.where(F.col(key).isNotNull()).select(*cols, F.lit("source").alias("origin"))
    only_target = current_rows(warehouse, key, cols).join(src.select(key), key, "left_anti")
    kept = only_target.select(*cols, F.lit("target").alias("origin"))
    return src.unionByName(kept)


def load_lag(warehouse: DataFrame, key: str = "people_id", changed: str = "updated_at",
             late_days: int = 7) -> DataFrame:
    """Per load batch: rows written, null keys, and how late the rows landed.

    A row's lag is the number of days from the UTC date of its last source
    change to the day it was loaded; rows later than ``late_days`` count as
    late.  One aggregate per batch, computed partially in each task.
    """
    lag = F.datediff(F.col("load_date"), utc_date(changed))
    return (warehouse.groupBy("load_id", "load_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.col(key).isNull().cast("bigint")).alias("null_keys"),
                 F.max(lag).alias("max_lag_days"),
                 F.sum((lag > late_days).cast("bigint")).alias("late_rows")))


def change_capture(earlier: DataFrame, later: DataFrame, key: str = "people_id",
                   columns: Sequence[str] = PEOPLE_COLUMNS) -> DataFrame:
    """The rows inserted, updated and deleted between two snapshots, one per changed key.

    Values are equal when both are null or both are identical.  A deleted
    row keeps its last values; ``changed_columns`` is sorted, and empty for
    inserts and deletes.
    """
    values = [c for c in columns if c != key]
    both = (earlier.select(key, F.struct(*values).alias("_old"))
            .join(later.select(key, F.struct(*values).alias("_new")), key, "full_outer"))
    updated = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(updated & ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(values)]))
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(F.size("changed_columns") > 0, "update"))
    return (both.withColumn("changed_columns", differing).withColumn("change", change)
            .where(F.col("change").isNotNull())
            .withColumn("_row", F.coalesce("_new", "_old"))
            .select(key, "change", "changed_columns", *[f"_row.{c}" for c in values]))


def next_history(history: DataFrame, snapshot: DataFrame, day: dt.date, key: str = "people_id",
                 columns: Sequence[str] = PEOPLE_COLUMNS) -> DataFrame:
    """A dated history after one more snapshot, taken on ``day``.

    An open version whose row changed or is gone is closed on ``day``; a new
    or changed row opens a version.  Closed versions pass through, and a
    snapshot that brings no change leaves the history as it was.
    """
    values = [c for c in columns if c != key]
    today, never = F.lit(day).cast("date"), F.lit(None).cast("date")
    versions = history.where("is_current").select(key, F.struct(*values).alias("_old"), F.col("valid_from").alias("_from"))
    both = versions.join(snapshot.select(key, F.struct(*values).alias("_new")), key, "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))

    def version(row: str, start, end):
        return F.when(F.col(row).isNotNull(), F.struct(
            F.col(row).alias("row"), start.alias("valid_from"), end.alias("valid_to")))

    changed = F.array_compact(F.array(
        version("_old", F.col("_from"), F.when(~same, today)), F.when(~same, version("_new", today, never))))
    opened = both.select(key, F.explode(changed).alias("_v")).select(
        key, *[f"_v.row.{c}" for c in values], "_v.valid_from", "_v.valid_to",
        F.col("_v.valid_to").isNull().alias("is_current"))
    return opened.unionByName(history.where("NOT is_current"))


def _range_checksums(sides: DataFrame, width: int) -> DataFrame:
    """The ranges of ``width`` keys whose two sides differ in rows or checksum."""
    return (sides.groupBy(F.floor(F.col("_key") / width).alias("_range")).agg(
        F.sum("_side").alias("_rows"), F.sum(F.col("_side") * F.col("_hash").cast("decimal(20,0)")).alias("_sum"))
        .where("_rows != 0 OR _sum != 0").select("_range"))


def range_differences(source: DataFrame, target: DataFrame, key: str = "people_id",
                      columns: Sequence[str] = PEOPLE_COLUMNS, width: int = 1 << 20, split: int = 64,
                      least: int = 256) -> DataFrame:
    """Keys whose rows differ between two tables, without comparing equal ranges row by row.

    Each side gives a row count and a checksum, free of order, per range of
    ``width`` whole-number keys.  Ranges that differ are split into ``split``
    parts until one holds ``least`` keys or fewer.  Only rows of the ranges
    that still differ are then compared by key.

    Returns ``key``, source_rows, target_rows and problem: 'missing' (source
    only), 'extra' (target only), 'repeated' (other row counts) or 'changed'.
    Rows without a key make one group.  Row contents are compared by 64-bit
    hashes.
    """
    hashed = F.xxhash64(*(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns))
    sides = (source.select(F.col(key).alias("_key"), F.lit(1).alias("_side"), hashed.alias("_hash"))
             .unionByName(target.select(F.col(key).alias("_key"), F.lit(-1).alias("_side"), hashed.alias("_hash"))))
    while True:
        ranges = _range_checksums(sides, width).checkpoint()
        of_range = F.floor(F.col("_key") / width).eqNullSafe(F.col("_range"))
        sides = sides.join(ranges, of_range, "left_semi")
        if width <= least:
            break
        width = max(width // split, 1)
    ours, theirs = F.col("_side") == 1, F.col("_side") == -1
    rows = sides.groupBy("_key").agg(
        F.count_if(ours).alias("source_rows"), F.count_if(theirs).alias("target_rows"),
        F.sum(F.col("_side") * F.col("_hash").cast("decimal(20,0)")).alias("_sum"))
    problem = (F.when(F.col("target_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra")
               .when(F.col("source_rows") != F.col("target_rows"), "repeated").when(F.col("_sum") != 0, "changed"))
    return (rows.select(F.col("_key").alias(key), "source_rows", "target_rows", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
