"""Where jobs keep the tables and checkpoints they write.

Jobs never write next to the process: they use the shared folder that the
cluster names in ``spark.checkpoint.dir`` (the folder Spark also uses for
``DataFrame.checkpoint``), or else a folder of the session's warehouse, so
every executor and a restarted driver see the same files.  Each run gets its
own fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, which is also its checkpoint folder from now on."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_ingestguard"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/ingestguard/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table of this run and read back, so that it is computed once and later plans begin there.

    Unlike a checkpoint, its files are compressed, and readers take only the columns they need.
    """
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
