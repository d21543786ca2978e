"""Streaming jobs stop, restart and still end with the batch results."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ingestguard.jobs import streams as jobs
from ingestguard.operators import claims as claim_ops
from ingestguard.operators import messages as msg_ops
from ingestguard.sources.topics import MESSAGE_COLUMNS, MESSAGE_ID, MESSAGE_SCHEMA
from ingestguard.streaming import topics as streams
from tests.conftest import tables

KEY = {"partition_counts": ["topic", "partition"], "hourly": ["topic", "hour"], "claims": ["claim_id"]}


def _split(folder: str, out: str) -> list[str]:
    """Copy the message table into four files; the last repeats rows of the first (redelivery)."""
    t = pq.read_table(f"{folder}/claim_messages.parquet")
    n = t.num_rows
    parts = [t.slice(0, n // 3), t.slice(n // 3, n // 3), t.slice(2 * (n // 3))]
    parts.append(parts[0].slice(0, 200))
    names = []
    for i, p in enumerate(parts):
        name = f"part-{i}.parquet"
        pq.write_table(pa.table(p), f"{out}/{name}")
        names.append(name)
    return names


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def arrivals(spark, scratch):
    """A folder that first holds two message files, and a way to let the others arrive."""
    import os
    import shutil

    src = f"{scratch}/all"
    inbox = f"{scratch}/inbox"
    os.makedirs(src)
    os.makedirs(inbox)
    names = _split(tables("odd"), src)
    for n in names[:2]:
        shutil.copy(f"{src}/{n}", f"{inbox}/{n}")

    def arrive():
        for n in names[2:]:
            shutil.copy(f"{src}/{n}", f"{inbox}/{n}")

    batch = spark.read.parquet(f"{tables('odd')}/claim_messages.parquet")
    return inbox, arrive, batch


def _stream(spark, inbox):
    return streams.message_file_stream(spark, inbox, "*.parquet", max_files_per_trigger=1)


def test_restart_gives_batch_results(spark, scratch, arrivals):
    inbox, arrive, batch = arrivals
    runs = {
        "partition_counts": lambda s, sink, ck: streams.partition_counts(s, sink, ck),
        "hourly": lambda s, sink, ck: streams.hourly_counts(s, sink, ck),
        "claims": lambda s, sink, ck: streams.claim_latest_upsert(s, sink, ck),
    }
    for name, run in runs.items():
        run(_stream(spark, inbox), f"{scratch}/{name}", f"{scratch}/{name}_ck")
    arrive()
    for name, run in runs.items():
        run(_stream(spark, inbox), f"{scratch}/{name}", f"{scratch}/{name}_ck")

    got = streams.latest_rows(spark, f"{scratch}/partition_counts", KEY["partition_counts"])
    want = msg_ops.topic_partition_offsets(batch).selectExpr(
        "topic", "partition", "messages", "max_offset AS last_offset")
    assert _rows(got, got.columns) == _rows(want, got.columns)

    got = streams.latest_rows(spark, f"{scratch}/hourly", KEY["hourly"])
    want = msg_ops.topic_hourly_counts(batch)
    assert _rows(got, want.columns) == _rows(want, want.columns)

    got = streams.latest_rows(spark, f"{scratch}/claims", KEY["claims"])
    want = claim_ops.claim_latest_state(batch)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_bounded_dedup_state(spark, scratch, arrivals):
    inbox, arrive, batch = arrivals
    for _ in range(2):
        streams.dedup_messages(_stream(spark, inbox), f"{scratch}/d", f"{scratch}/d_ck",
                               copies_within="3650 days")
        arrive()
    raw = spark.read.parquet(f"{scratch}/d")
    assert raw.count() == batch.dropDuplicates(MESSAGE_ID).count()


@pytest.fixture()
def landed_folder(spark, scratch):
    """Made-up messages landed as a folder of several files: five messages of two claims, one of them delivered twice."""
    rows = [(None, f'{{"claim_id": "{"ab"[i % 2]}", "status": "s{i}"}}'.encode(), "claims.ingest", i % 2, i,
             dt.datetime(2026, 1, 1, i), 0) for i in (0, 1, 2, 3, 4, 4)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{scratch}/claim_messages.parquet")
    return scratch


def test_latest_claims_from_a_folder_of_files(spark, landed_folder):
    found = jobs.streaming_claim_latest_upsert(spark, landed_folder).collect()
    assert sorted((r.claim_id, r.status, r.messages) for r in found) == [("a", "s4", 3), ("b", "s3", 2)]
    assert jobs.streaming_topic_to_wide_column(spark, landed_folder).count() == 5


def test_unique_messages_from_a_folder_of_files(spark, landed_folder):
    assert sorted(r.offset for r in jobs.streaming_dedup_messages(spark, landed_folder).collect()) == [0, 1, 2, 3, 4]


def test_hourly_counts_from_a_folder_of_files(spark, landed_folder):
    assert [r.messages for r in jobs.streaming_hourly_counts(spark, landed_folder).collect()] == [1] * 5


def test_partition_counts_from_a_folder_of_files(spark, landed_folder):
    found = jobs.streaming_partition_counts(spark, landed_folder).collect()
    assert sorted((r.partition, r.messages, r.last_offset) for r in found) == [(0, 3, 4), (1, 2, 3)]


@pytest.fixture()
def quiet_topic(spark, scratch):
    """A topic that no message has reached yet."""
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/claim_messages.parquet")
    return scratch


def test_unique_messages_of_a_quiet_topic(spark, quiet_topic):
    found = jobs.streaming_dedup_messages(spark, quiet_topic)
    assert found.columns == MESSAGE_COLUMNS and found.isEmpty()
    assert jobs.streaming_claim_latest_upsert(spark, quiet_topic).isEmpty()


def test_a_missing_topic_is_no_quiet_topic(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.streaming_dedup_messages(spark, scratch)


def test_hourly_counts_of_a_quiet_topic(spark, quiet_topic):
    found = jobs.streaming_hourly_counts(spark, quiet_topic)
    assert found.columns == ["topic", "hour", "messages", "bytes"] and found.isEmpty()


def test_partition_counts_of_a_quiet_topic(spark, quiet_topic):
    found = jobs.streaming_partition_counts(spark, quiet_topic)
    assert found.columns == ["topic", "partition", "messages", "last_offset"] and found.isEmpty()
