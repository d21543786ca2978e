"""Jobs that write: publishing, storing, loading and merging, each run twice."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest

from ingestguard.jobs import cells as cell_jobs
from ingestguard.jobs import people as people_jobs
from ingestguard.operators.transforms import rows_to_json
from ingestguard.plans import loads
from ingestguard.sources.catalog import table_overwrite
from ingestguard.sources.topics import InvalidName, topic_publish
from tests import plain as ref
from tests.conftest import tables


def _name(stem: str) -> str:
    return f"{stem}_{uuid.uuid4().hex[:8]}"


def test_publish_continues_offsets(spark, scratch):
    people = spark.read.parquet(f"{tables('sf0.01')}/people.parquet")
    values = rows_to_json(people).select("value")
    path = f"{scratch}/messages"
    first = topic_publish(values, path, "people.snapshot", partitions=4).collect()
    second = topic_publish(values, path, "people.snapshot").collect()
    n = people.count()
    assert len(first) == len(second) == n
    for batch in (first, second):
        assert sorted(bytes(r.value) for r in batch) == sorted(
            r.value.encode() for r in values.collect())
        assert all(r.key is None and r.timestampType == 0 and r.topic == "people.snapshot" for r in batch)
    offsets = defaultdict(list)
    for r in first + second:
        offsets[r.partition].append(r.offset)
    for offs in offsets.values():
        assert sorted(offs) == list(range(len(offs)))
    assert spark.read.parquet(path).count() == 2 * n
    with pytest.raises(InvalidName):
        topic_publish(values, path, " claims.ingest")


# Responses made up for the test: two good pages, an empty array, an HTML error and a cut body.
BODIES = [
    (1, "u1", 200, '[{"claim_id":"C1","amount":1.5,"x":null},{"claim_id":"C2"}]'),
    (2, "u2", 200, '{"claim_id":"C3","witness":{"name":"W","phone":null}}'),
    (3, "u3", 200, "[]"),
    (4, "u4", 503, "<html>busy</html>"),
    (5, "u5", 200, '[{"claim_id":"C4"'),
    (6, "u6", 200, ""),
]


def test_ingest_job_over_the_tables(spark):
    report = __import__("ingestguard.jobs.responses", fromlist=["x"]).api_claims_ingest(
        spark, tables("sf0.001")).first()
    assert report.passed and report.fetched_rows > 0


def test_incremental_load_reruns_append_only_missing(spark, scratch):
    folder = tables("sf0.01")
    people = spark.read.parquet(f"{folder}/people.parquet")
    warehouse = spark.read.parquet(f"{folder}/people_warehouse.parquet")
    name = f"test_db.{_name('wh')}"
    spark.sql("CREATE DATABASE IF NOT EXISTS test_db")
    table_overwrite(warehouse, name, f"{scratch}/wh")
    appended, report = loads.incremental_load_above_threshold(people, name, "people_id", 14)
    ids = {r.people_id for r in appended.collect()}
    present = {r["people_id"] for r in ref.rows(folder, "people_warehouse")}
    assert ids == {r["people_id"] for r in ref.rows(folder, "people")
                   if r["people_id"] > 14 and r["people_id"] not in present}
    assert len({r.load_id for r in appended.collect()}) == 1
    assert report.first().target_count == warehouse.where("people_id > 14").count() + len(ids)
    again, _ = loads.incremental_load_above_threshold(people, name, "people_id", 14)
    assert again.count() == 0
    assert spark.table(name).count() == warehouse.count() + len(ids)


def test_merge_rerun_is_a_no_op(spark, scratch):
    folder = tables("odd")
    people = spark.read.parquet(f"{folder}/people.parquet")
    name = f"test_db.{_name('merge')}"
    spark.sql("CREATE DATABASE IF NOT EXISTS test_db")
    table_overwrite(spark.read.parquet(f"{folder}/people_warehouse.parquet"), name, f"{scratch}/w0")
    once = sorted(map(tuple, loads.people_upsert_merge(people, name, f"{scratch}/w1").collect()), key=str)
    twice = sorted(map(tuple, loads.people_upsert_merge(people, name, f"{scratch}/w2").collect()), key=str)
    assert once == twice
    assert len({r[0] for r in once}) == len(once)


def test_overwrite_jobs_repeat(spark):
    folder = tables("sf0.001")
    a = people_jobs.full_load_and_verify(spark, folder).first()
    b = people_jobs.full_load_and_verify(spark, folder).first()
    assert tuple(a) == tuple(b) and a.passed
    n = spark.read.parquet(f"{folder}/people.parquet").count()
    assert people_jobs.table_overwrite(spark, folder).count() == n


def test_snapshot_export_replaces_earlier(spark, scratch):
    cells = spark.read.parquet(f"{tables('odd')}/claim_cells.parquet")
    first = loads.wide_column_snapshot_export(cells, f"{scratch}/e").count()
    second = loads.wide_column_snapshot_export(cells, f"{scratch}/e")
    assert second.count() == first
    assert second.groupBy("table_name", "row_key").count().where("count > 1").count() == 0
    per_table = {r.table_name: r["count"] for r in second.groupBy("table_name").count().collect()}
    assert per_table == {r.table_name: r.row_count
                         for r in cell_jobs.wide_column_row_count(spark, tables("odd")).collect()}


class _FileStore:
    """A stand-in store client for the test: each batch becomes one JSON file."""

    def __init__(self, folder):
        self.folder = folder

    def put(self, batch):
        import json
        import uuid as _uuid

        with open(f"{self.folder}/{_uuid.uuid4().hex}.json", "w") as f:
            json.dump([{k: (v.hex() if isinstance(v, (bytes, bytearray)) else v) for k, v in c.items()}
                       for c in batch], f)

    def close(self):
        pass
