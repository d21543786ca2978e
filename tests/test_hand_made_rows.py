"""Small made-up inputs that name the exact result of single operators."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ingestguard.operators import claims, json_records, messages
from ingestguard.plans import loads
from ingestguard.sources import catalog
from ingestguard.sources.topics import MESSAGE_SCHEMA

CELLS = "table_name string, row_key binary, family binary, qualifier binary, ts bigint, seq bigint, value binary"


def test_exports_keep_a_table_name_of_digits(spark, scratch):
    cells = spark.createDataFrame([("007", b"r", b"f", b"q", 1, 1, b"v"), ("x", b"r", b"f", b"q", 1, 1, b"v")], CELLS)
    for _ in range(2):
        exported = loads.wide_column_snapshot_export(cells, f"{scratch}/export")
    assert sorted(r.table_name for r in exported.collect()) == ["007", "x"]
    assert spark.read.parquet(f"{scratch}/export").count() == 2
    compacted = loads.cell_table_compaction(cells, f"{scratch}/compact")
    assert sorted(r.table_name for r in compacted.collect()) == ["007", "x"]


def test_registration_follows_replaced_files(spark, scratch):
    path, name = f"{scratch}/t", "default.replaced_files"
    spark.range(3).write.parquet(path)
    catalog.register_external_table(spark, name, path)
    assert spark.table(name).count() == 3
    spark.range(5).write.mode("overwrite").parquet(path)
    catalog.register_external_table(spark, name, path)
    assert spark.table(name).count() == 5
    spark.range(2).withColumn("more", F.lit("x")).write.mode("overwrite").parquet(path)
    catalog.register_external_table(spark, name, path)
    assert spark.table(name).columns == ["id", "more"]


def test_bodies_cut_short_and_repeated_names(spark):
    bodies = ['[\n{"claim_id": "A"},\n{"claim_id": "B"},\n{"cla', '{"claim_id": "C", "claim_id": "D"}',
              '{"claim_id": "E"}\n\n{"claim_id": "F"}']
    responses = spark.createDataFrame([(i, "u", 200, b) for i, b in enumerate(bodies)],
                                      "response_id bigint, url string, http_status int, body string")
    found = claims.claim_records_from_responses(responses).collect()
    assert sorted((r.response_id, r.claim_id) for r in found) == [(1, "D"), (2, "E"), (2, "F")]
    bad = claims.corrupt_response_quarantine(responses).collect()
    assert [(r.response_id, r.reason) for r in bad] == [(0, "not_json")]


def test_inferred_records_keep_objects_and_field_names(spark):
    bodies = spark.createDataFrame([("[1,2]",), ('{"a":1,"VOID":2}',), ('[{"a":1.5,"b":null}]',)], "body string")
    rows = json_records.json_infer_records(bodies).collect()
    assert sorted((float(r.a), r.VOID) for r in rows if r.a is not None) == [(1.0, 2), (1.5, None)]
    fields = {r.field: (r.type, r.records) for r in json_records.field_summary(bodies).collect()}
    assert fields == {"a": ("double", 2), "VOID": ("bigint", 1), "b": ("string", 0)}


def test_summaries_shuffle_no_message_values(spark, scratch):
    spark.createDataFrame([(b"k", b"v", "t", 0, 1, None, 0)], MESSAGE_SCHEMA).write.parquet(f"{scratch}/m")
    topic = spark.read.parquet(f"{scratch}/m")
    for summary in (messages.topic_partition_offsets, messages.topic_hourly_counts):
        plan = summary(topic)._jdf.queryExecution().executedPlan().toString()
        exchanged = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
        assert exchanged and not any(re.search(r"(?<![\w(])value#", line.split("keys=[")[1].split("]")[0]) for line in exchanged)
