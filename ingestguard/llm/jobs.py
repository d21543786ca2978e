"""Jobs over a folder of landed tables: documents, labels, pages and benchmark texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestguard.jobs.common import table
from ingestguard.llm import (bit_packed_ids, byte_bpe, decontamination, host_reputation, html_text, near_duplicates,
                             packing, quality_rules, token_alignment, toxicity)
from ingestguard.workspace import run_dir

#: URL rules that hold whatever a host's reputation is.
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")

#: Texts with this score or more are taken as toxic.
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by its host's labelled pages.

    A page counts as good if the label with its id says good quality and not toxic.
    """
    outcomes = table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double").alias("good"))
    return host_reputation.judge_urls(table(spark, tables_dir, "pages"), outcomes, ALLOWED_URLS, BLOCKED_URLS)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group copies and near copies of documents and keep one of each group."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repetitions of every document and say which to keep."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents")).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, and list what the files hold."""
    path = run_dir(spark, "token_files")
    bit_packed_ids.write_ids(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return bit_packed_ids.read_ids(spark, path)


def held_out() -> Column:
    """Documents whose labels are kept for testing: a quarter, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels that are not held out."""
    documents = table(spark, tables_dir, "documents")
    model = toxicity.train(documents, table(spark, tables_dir, "labels"), ~held_out())
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it, and give digests of both."""
    return byte_bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align every document's tokens in two vocabularies and say how typical its pairs of tokens are."""
    return token_alignment.alignment_summary(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                             tokenizer_file("piece_bpe_32k.model"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that hold passages of benchmark items, and which items."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    overlap, n_hit = F.col("overlap"), decontamination.hit_words(F.col("overlap"))
    return decontamination.find_overlaps(documents, table(spark, tables_dir, "benchmark")).select(
        "doc_id", overlap["n_words"].alias("n_words"), n_hit.alias("n_hit"),
        F.size(overlap["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
