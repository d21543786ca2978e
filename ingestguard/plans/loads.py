"""Loads into warehouse tables, each safe to run again."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingestguard.operators.cells import compact_cells, wide_column_scan
from ingestguard.operators.claims import compact_batches, latest_claims
from ingestguard.operators.people import PEOPLE_COLUMNS, current_rows, next_history, upsert_merge
from ingestguard.operators.transforms import filter_above_key
from ingestguard.plans.checks import LoadCheckFailed, count_report, incremental_count_check
from ingestguard.sources.catalog import point_table, table_overwrite, table_replace


def full_load_and_verify(source: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Replace ``table`` with a full snapshot of ``source``, read it back and compare counts.

    The source is counted while it is written (an observed metric), so it
    is read only once.  Running twice leaves the same table and report.
    """
    spark = source.sparkSession
    seen = Observation(f"load_{uuid.uuid4().hex}")
    table_overwrite(source.observe(seen, F.count(F.lit(1)).alias("rows")), table, path)
    written = int(seen.get["rows"])
    counted = spark.table(table).agg(F.count(F.lit(1)).alias("target_count"))
    return (counted.select(F.lit(written).cast("bigint").alias("source_count"), "target_count")
            .withColumn("difference", F.col("source_count") - F.col("target_count"))
            .withColumn("passed", F.col("difference") == 0))


def incremental_load_above_threshold(source: DataFrame, warehouse: str, key: str, threshold,
                                     load_id: int | None = None,
                                     load_date: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Append to ``warehouse`` the source rows above ``threshold`` whose key it still lacks.

    The increment is fixed (checkpointed) before it is appended, so it is
    computed once against the warehouse as it was.  Existing rows are never
    changed, and a rerun after a stop appends only what is still missing.
    ``load_id`` defaults to one more than the greatest in the warehouse.
    Returns the appended rows and the count report above the threshold
    afterwards.
    """
    spark = source.sparkSession
    current = spark.table(warehouse)
    if load_id is None:
        top = current.agg(F.max("load_id")).first()[0]
        load_id = (int(top) if top is not None else 0) + 1
    day = load_date or dt.datetime.now(dt.timezone.utc).date()
    present = current.where(F.col(key).isNotNull()).select(key).distinct()
    increment = (filter_above_key(source, key, threshold)
                 .join(present, key, "left_anti")
                 .select(*source.columns,
                         F.lit(load_id).cast("bigint").alias("load_id"),
                         F.lit(day).cast("date").alias("load_date"))
                 .checkpoint(eager=True))
    increment.select(*current.columns).write.mode("append").insertInto(warehouse)
    report = incremental_count_check(source, spark.table(warehouse), key, threshold)
    return increment, report


def people_upsert_merge(source: DataFrame, warehouse: str, path: str) -> DataFrame:
    """Merge ``source`` into the warehouse table by key and write the result in its place.

    The merged rows are checkpointed before the table is replaced, since
    a table cannot be overwritten while the plan still reads it.  A rerun
    with the same source writes the same rows.
    """
    spark = source.sparkSession
    merged = upsert_merge(source, spark.table(warehouse)).checkpoint(eager=True)
    return table_overwrite(merged, warehouse, path)


def wide_column_snapshot_export(cells: DataFrame, folder: str) -> DataFrame:
    """Export the current state of every wide-column table, one row per row key.

    The folder is partitioned by ``table_name``; an export into the same
    folder replaces the earlier one.
    """
    rows = wide_column_scan(cells)
    rows.write.mode("overwrite").partitionBy("table_name").parquet(folder)
    # With the schema given, a table named by digits keeps its name as text.
    return cells.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def cell_table_compaction(cells: DataFrame, folder: str) -> DataFrame:
    """Write the current version of every cell to ``folder`` and return what was written.

    The compacted cells are partitioned by table and by the UTC day of the
    version, rebalanced so that each partition gets about one file.
    """
    from ingestguard.sources.wide_column import DAY, version_day

    compacted = compact_cells(cells).withColumn(DAY, version_day(F.col("ts")))
    (compacted.hint("rebalance", "table_name", DAY)
     .write.mode("errorifexists").partitionBy("table_name", DAY).parquet(folder))
    return (cells.sparkSession.read.schema(compacted.schema).parquet(folder)
            .select("table_name", "row_key", "family", "qualifier", "ts", "seq", "value"))


def people_history_load(snapshot: DataFrame, day: dt.date, history: str, path: str) -> DataFrame:
    """Add the snapshot taken on ``day`` to the history table, which begins empty.

    The new history is written to the new folder ``path``.  A snapshot older
    than the latest change in the history is refused.
    """
    spark = snapshot.sparkSession
    if spark.catalog.tableExists(history):
        versions = spark.table(history)
        last = versions.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if last is not None and day < last:
            raise ValueError(f"the history already holds changes of {last}, after {day}")
    else:
        versions = spark.createDataFrame([], snapshot.select(
            *PEOPLE_COLUMNS, F.lit(day).alias("valid_from"), F.lit(day).alias("valid_to"),
            F.lit(True).alias("is_current")).schema)
    return table_replace(next_history(versions, snapshot, day), history, path)


def claims_warehouse_load(messages: DataFrame, people: DataFrame, loaded: str, waiting: str,
                          path: str, topic: str = "claims.ingest") -> DataFrame:
    """Each claim's latest state with its person's details, in two warehouse tables.

    Claims whose person is in ``people`` go to table ``loaded``, the others to
    ``waiting``.  Both are written anew under the new folder ``path``, so a
    claim moves over once its person has come.  Returns the rows of both.
    """
    persons = current_rows(people).select(
        "people_id", F.col("city").alias("person_city"), F.col("country_code").alias("person_country"),
        F.lit(True).alias("_found"))
    joined = (latest_claims(messages, topic).join(persons, "people_id", "left")
              .select("claim_id", "people_id", "policy_no", "claim_date", "amount", "currency", "status",
                      "person_city", "person_country", F.coalesce("_found", F.lit(False)).alias("person_loaded"))
              .checkpoint())
    return (table_replace(joined.where("person_loaded"), loaded, f"{path}/loaded")
            .unionByName(table_replace(joined.where("NOT person_loaded"), waiting, f"{path}/waiting")))


def fold_sink(batches: DataFrame, folded: str, path: str, through: int | None = None) -> DataFrame:
    """Fold the batches of an upsert-style sink into table ``folded``, one row per claim.

    The greatest batch_id in the table tells how far it has come: only later
    batches are added, so a rerun counts nothing twice.  The sink itself is
    left alone and may go on growing; ``sink_rows`` reads both together.
    While its stream runs, pass ``through=last_finished_batch(...)``, so that
    a batch that is still being written is left for the next time.
    """
    ready = batches if through is None else batches.where(F.col("batch_id") <= through)
    return table_replace(compact_batches(sink_rows(ready, folded)), folded, path)


def sink_rows(batches: DataFrame, folded: str) -> DataFrame:
    """The folded rows and those of all batches since."""
    spark = batches.sparkSession
    if not spark.catalog.tableExists(folded):
        return batches
    done = spark.table(folded)
    last = done.agg(F.max("batch_id")).first()[0]
    return done.unionByName(batches if last is None else batches.where(F.col("batch_id") > last))


def publish_checked(copy: DataFrame, source: DataFrame, table: str, path: str) -> DataFrame:
    """Replace ``table`` with ``copy``, but only if that holds as many rows as ``source``.

    The copy is written to the new folder ``path``, where no reader looks, and
    counted there.  If the counts are equal the table is pointed at it in one
    step; otherwise, or if the run stops before that, readers keep the old
    rows.  Report: source_count, target_count, passed, live_count.
    """
    spark = copy.sparkSession
    copy.write.parquet(path)
    report = count_report(source, spark.read.parquet(path)).first()
    if report["passed"]:
        point_table(spark, table, path)
    live = spark.table(table).count() if spark.catalog.tableExists(table) else 0
    return spark.createDataFrame([(report["source_count"], report["target_count"], report["passed"], live)],
                                 "source_count bigint, target_count bigint, passed boolean, live_count bigint")


def watermark_load(source: DataFrame, table: str, marks: str, path: str, key: str = "people_id",
                   changed: str = "updated_at") -> DataFrame:
    """Load the source rows changed since the last good load, and return the warehouse table.

    ``marks`` is a table with one row per good load: load_number and mark, the
    greatest ``changed`` loaded so far.  Rows above the last mark replace those
    with their key (rows without a key replace each other); all other rows
    stay.  Each row tells in load_number which load wrote it.  The new table is
    written under the new folder ``path``, and its rows above the old mark are
    counted against the source.  Only if the counts are equal do readers get
    it, and only then does the mark move.  A load that failed or stopped is
    repeated by calling it again.
    """
    spark = source.sparkSession
    last = None
    if spark.catalog.tableExists(marks):
        last = spark.table(marks).orderBy(F.desc("load_number")).select("load_number", F.unix_micros("mark").alias("at")).first()
    above = F.lit(True) if last is None else F.col(changed) > F.timestamp_micros(F.lit(last["at"]))
    number = 1 if last is None else last["load_number"] + 1
    rows = source.where(above).withColumn("load_number", F.lit(number))
    if spark.catalog.tableExists(table):
        if rows.isEmpty():
            return spark.table(table)
        ids = rows.select(F.col(key).alias("_id"))
        rows = rows.unionByName(spark.table(table).join(ids, F.col(key).eqNullSafe(F.col("_id")), "left_anti"))
    rows.write.parquet(f"{path}/rows")
    written = spark.read.parquet(f"{path}/rows")
    report = count_report(source.where(above), written.where(above)).first()
    if not report["passed"]:
        raise LoadCheckFailed(f"{table} would hold {report['target_count']} of {report['source_count']} changed rows")
    loaded = point_table(spark, table, f"{path}/rows")
    (written.agg(F.max(changed).alias("mark")).where("mark IS NOT NULL").select(F.lit(number).alias("load_number"), "mark")
     .write.mode("append").saveAsTable(marks))
    return loaded
