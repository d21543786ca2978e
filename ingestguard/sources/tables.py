"""Landed tables: a folder that holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; filters and column choices reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The rows that earlier runs appended to a folder, or None before the first run."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
