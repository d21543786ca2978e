"""Jobs over ``claim_responses``, the archived responses of the claims API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestguard.jobs.common import CLAIMS_TOPIC, ingest_targets, job_dir, new_table_name, table
from ingestguard.operators import claims as ops
from ingestguard.operators import json_records
from ingestguard.operators.ordinals import spread
from ingestguard.plans.ingest import api_ingest_from_urls, record_run
from ingestguard.plans.ingest import api_claims_ingest as ingest
from ingestguard.sources.http import http_fetch as fetch


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "claim_responses")


def api_claims_ingest(spark: SparkSession, tables_dir: str, topic: str = CLAIMS_TOPIC,
                      run_folder: str | None = None) -> DataFrame:
    """Ingest the successful API responses into a topic and a wide-column table.

    The landed ``claim_messages`` is the topic's read-only archive; new
    messages are appended on top of it in ``run_folder``, by default a new one.
    """
    folder = run_folder or job_dir(spark, "api_claims_ingest")
    return ingest(_responses(spark, tables_dir), ingest_targets(spark, tables_dir, folder, topic))


def url_claims_ingest(spark: SparkSession, tables_dir: str, urls: str | None = None, topic: str = CLAIMS_TOPIC,
                      run_folder: str | None = None) -> DataFrame:
    """Fetch API pages and ingest them as ``api_claims_ingest`` does.

    ``urls`` is a text file with one URL per line; without it, the URLs of the
    archived responses are fetched anew.
    """
    pages = (spark.read.text(urls).select(F.trim("value").alias("url")).where("url <> ''") if urls
             else _responses(spark, tables_dir).select(F.trim("url").alias("url")).distinct())
    folder = run_folder or job_dir(spark, "url_claims_ingest")
    return api_ingest_from_urls(pages, ingest_targets(spark, tables_dir, folder, topic), f"{folder}/failed_urls")


def ingest_stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reports of two ingests of the same responses, the second on top of the first."""
    folder = job_dir(spark, "ingest_stage_audit")
    targets, history = ingest_targets(spark, tables_dir, folder), new_table_name(spark, "ingest_runs")
    for _ in range(2):
        runs = record_run(ingest(_responses(spark, tables_dir), targets), history, f"{folder}/runs")
    return runs


def http_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every distinct URL of the archived responses on the executors.

    Each URL gives its body or the error that stopped the request.  The
    result is written once, since fetching has side effects.
    """
    urls = _responses(spark, tables_dir).select(F.trim("url").alias("url")).distinct()
    path = f"{job_dir(spark, 'http_fetch')}/fetched"
    fetch(urls, "url", timeout=5.0).write.parquet(path)
    return spark.read.parquet(path)


def claim_records_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim record of every response body, typed."""
    return ops.claim_records_from_responses(_responses(spark, tables_dir))


def corrupt_response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose body yields no claim record, written to a quarantine table."""
    path = f"{job_dir(spark, 'corrupt_response_quarantine')}/quarantine"
    ops.corrupt_response_quarantine(_responses(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def claim_duplicates_across_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims served more than once by the API, and whether the copies agree."""
    return ops.claim_duplicates_across_responses(_responses(spark, tables_dir))


def api_topic_claim_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids served by the API but absent from the topic, and the reverse."""
    api = ops.claim_records_from_responses(_responses(spark, tables_dir))
    topic = ops.claim_messages_parsed(table(spark, tables_dir, "claim_messages"), CLAIMS_TOPIC)
    return ops.api_topic_claim_reconciliation(api, topic)


def response_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested page: fetches, successes, failures and distinct bodies."""
    return ops.response_fetch_summary(_responses(spark, tables_dir))


def claim_ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of reporting, how many API claims reached the topic and the store, and how long that took."""
    return ops.claim_ingest_latency(_responses(spark, tables_dir), table(spark, tables_dir, "claim_messages"),
                                    table(spark, tables_dir, "claim_cells"))


def json_infer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer one schema from all API records, store the records in it, and list its fields."""
    bodies = spread(table(spark, tables_dir, "claim_responses").select("response_id", "body"), "response_id")
    json_records.json_infer_records(bodies).write.parquet(f"{job_dir(spark, 'json_infer_records')}/records")
    return json_records.field_summary(bodies)
