"""Republishing a topic by claim, on the landed tables and in two steps."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ingestguard.jobs import topics
from ingestguard.operators.claims import claim_latest_state
from ingestguard.sources.tables import read_table
from tests.conftest import tables


def check_order(moved) -> None:
    """Equal keys share a partition and keep the order of time; offsets have no gaps."""
    assert moved.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").isEmpty()
    parts = moved.groupBy("partition").agg(F.max("offset").alias("last"), F.count_distinct("offset").alias("n"), F.count("*").alias("rows"))
    assert all(p.last + 1 == p.n == p.rows for p in parts.collect())
    own = Window.partitionBy("key")
    place = lambda *c: F.row_number().over(own.orderBy(*c))
    assert moved.select(
        place("offset").alias("a"), place("timestamp", "source_partition", "source_offset").alias("b")).where("a != b").isEmpty()


def test_claims_move_once_and_in_order(spark):
    folder = tables("sf0.001")
    moved = topics.topic_rekey_by_claim(spark, folder)
    check_order(moved)
    messages = read_table(spark, folder, "claim_messages")
    assert moved.count() == claim_latest_state(messages).agg(F.sum("messages")).first()[0]
