"""One report over all load and ingest checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestguard.jobs import cells, people
from ingestguard.jobs.common import job_dir, table
from ingestguard.operators.messages import message_json_validation
from ingestguard.plans import checks


def load_validation_report(spark: SparkSession, tables_dir: str, fail: bool = False,
                           run_folder: str | None = None) -> DataFrame:
    """Defects found by every check after a load, with a verdict each.

    The report is appended to the folder ``reports`` of ``run_folder`` (by
    default a new one) with the id and time of this run.  With ``fail``, a
    check that did not pass raises an error once the report is stored.
    """
    path, run = f"{run_folder or job_dir(spark, 'load_validation_report')}/reports", uuid.uuid4().hex
    differences = [(people.full_load_count_check, "people_warehouse"),
                   (people.incremental_load_count_check, "people_warehouse"),
                   (cells.topic_store_count_check, "claims_ingest")]
    listings = [(people.people_key_reconciliation, "people_warehouse"),
                (people.people_content_diff, "people_warehouse"),
                (cells.unstored_messages, "claims_ingest")]
    invalid = message_json_validation(table(spark, tables_dir, "claim_messages"))
    report = checks.defect_report(
        {(job.__name__, subject): job(spark, tables_dir) for job, subject in differences},
        {(job.__name__, subject): job(spark, tables_dir) for job, subject in listings}
        | {("message_json_validation", "claim_messages"): invalid},
        cells.wide_column_validate(spark, tables_dir))
    (report.withColumns({"run_id": F.lit(run), "run_at": F.current_timestamp()})
     .write.mode("append").parquet(path))
    stored = spark.read.parquet(path).where(F.col("run_id") == run).drop("run_id", "run_at")
    return checks.assert_passed(stored) if fail else stored
