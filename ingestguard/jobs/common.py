"""Helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ingestguard.plans.ingest import IngestTargets
from ingestguard.sources.catalog import ensure_database, landing_database, register_external_table
from ingestguard.sources.tables import read_table, table_path
from ingestguard.workspace import run_dir, shared_dir

CLAIMS_TOPIC = "claims.ingest"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table; also makes sure that the session has a folder for checkpoints."""
    shared_dir(spark)
    return read_table(spark, tables_dir, name)


def landing_catalog(spark: SparkSession, tables_dir: str) -> str:
    """The catalog database naming the landed tables of a folder (created on first use)."""
    db = landing_database(tables_dir)
    ensure_database(spark, db, f"{shared_dir(spark)}/ingestguard/catalog/{db}.db")
    return db


def catalog_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Register a landed table in the catalog and return its qualified name."""
    db = landing_catalog(spark, tables_dir)
    return register_external_table(spark, f"{db}.{name}", table_path(tables_dir, name))


def work_database(spark: SparkSession) -> str:
    """A catalog database for the tables that jobs write."""
    db = "ingestguard_work"
    ensure_database(spark, db, f"{shared_dir(spark)}/ingestguard/catalog/{db}.db")
    return db


def new_table_name(spark: SparkSession, stem: str) -> str:
    return f"{work_database(spark)}.{stem}_{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def run_table(stem: str, folder: str) -> str:
    """A wide-column table name for one run, the same whenever the run's folder is the same."""
    return f"{stem}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def ingest_targets(spark: SparkSession, tables_dir: str, folder: str, topic: str = CLAIMS_TOPIC) -> IngestTargets:
    """Tables in ``folder`` for an ingest on top of the archived topic."""
    return IngestTargets(message_table=f"{folder}/messages", topic=topic,
                         cell_table=run_table("claims_ingest", folder),
                         cell_path=f"{folder}/cells", database=work_database(spark),
                         quarantine_path=f"{folder}/quarantine",
                         archive=table_path(tables_dir, "claim_messages"))
