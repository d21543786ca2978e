"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame.  It
is stored and read again before the next one begins, so a lost stage never
repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestguard.jobs.common import table
from ingestguard.llm import near_duplicates, packing, quality_rules, toxicity
from ingestguard.llm.components import stored
from ingestguard.llm.jobs import TOXIC_SCORE, tokenizer_file
from ingestguard.workspace import run_dir


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, takes as toxic."""
    model = toxicity.train(documents, table(spark, tables_dir, "labels"), F.lit(True))
    return (toxicity.with_toxicity(documents, model, "_toxicity").where(F.col("_toxicity") < TOXIC_SCORE)
            .select(*documents.columns))


def of_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality_rules.judge_quality(documents, "_quality").where("_quality.kept").select(*documents.columns)


def without_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, also where rows repeat or have no doc_id."""
    keyed = stored(documents.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("_row"))
    return keyed.join(dropped, "_row", "left_anti").select(*documents.columns)


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents, each stored in a folder of this run."""
    documents, path = table(spark, tables_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{path}/{number}")
        documents = spark.read.parquet(f"{path}/{number}")
    return documents
