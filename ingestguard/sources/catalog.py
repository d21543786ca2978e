"""Warehouse tables reached through the session catalog."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _quote(identifier: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in identifier.split("."))


def catalog_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a warehouse table by its qualified name, as the catalog defines it."""
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if it is absent, optionally placing its tables under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    try:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    except AnalysisException as err:
        if "ALREADY_EXISTS" not in str(err):
            raise


def register_external_table(spark: SparkSession, name: str, path: str,
                            fmt: str = "parquet") -> str:
    """Name files that already exist as a catalog table; dropping it keeps the files.

    Naming them again picks up replaced files and, where columns changed,
    the new columns.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.refreshByPath(path)
        stored = spark.read.format(fmt).load(path)
        if spark.table(name).dtypes == stored.dtypes:
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {_quote(name)}")
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING {fmt} LOCATION '{path}'")
    except AnalysisException as err:
        if "ALREADY_EXISTS" not in str(err):
            raise
    return name


def landing_database(folder: str) -> str:
    """A stable database name for the tables of one landing folder."""
    return "landing_" + hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def table_overwrite(df: DataFrame, name: str, path: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Replace a table's whole content with ``df``, creating the table if absent.

    With ``path`` the table is external and its files live there.  Returns
    the table read back by name.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_replace(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, then point the table ``name`` at it.

    ``df`` may read the table itself.  Readers see the old rows until the new
    ones are complete, and the old files stay where they are.
    """
    df.write.parquet(path)
    return point_table(df.sparkSession, name, path)


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let the table ``name`` read the files in ``path`` from now on, creating it if absent."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{path}'")
    return spark.table(name)
