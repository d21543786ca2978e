"""Plan checks: no window without a partition key over data-sized input."""

from __future__ import annotations

import inspect

import pytest

from ingestguard.jobs import cells, people, responses, topics
from tests.conftest import tables

# Jobs whose plans are checked; streaming jobs and the network fetch are left out.
JOBS = {name: getattr(m, name) for m in (cells, people, responses, topics)
        for name in dir(m) if not name.startswith("_") and callable(getattr(m, name))
        and getattr(getattr(m, name), "__module__", "") == m.__name__}
for fetching in ("http_fetch", "url_claims_ingest"):
    JOBS.pop(fetching)


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows(df):
    plan = df._jdf.queryExecution().sparkPlan()
    found = []
    for node in _nodes(plan):
        if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().size() == 0:
            found.append(node.child().output().toString())
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_windows_have_partition_keys(spark, name):
    df = JOBS[name](spark, tables("sf0.001"))
    # The ordinal helper's one window runs over one size row per range.
    bad = [out for out in _unpartitioned_windows(df) if "_ord_size" not in out]
    assert not bad, bad


def test_the_check_finds_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(df)


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, pushed", [
    ("topic_scan", "EqualTo(topic,claims.ingest)"),
    ("claim_latest_state", "EqualTo(topic,claims.ingest)"),
    ("wide_column_scan", "EqualTo(table_name,claims_by_field)"),
    ("claim_field_pivot", "EqualTo(table_name,claims_by_field)"),
    ("incremental_load_count_check", "GreaterThan(people_id,14)"),
    ("jdbc_query_scan", "GreaterThan(people_id,14)"),
])
def test_filters_reach_the_scan(spark, name, pushed):
    assert pushed in _plan_text(JOBS[name](spark, tables("sf0.001")))


@pytest.mark.parametrize("name", ["full_load_count_check", "row_count"])
def test_counts_read_no_columns(spark, name):
    plan = _plan_text(JOBS[name](spark, tables("sf0.001")))
    assert "ReadSchema: struct<>" in plan


def test_registry_names_every_job():
    from ingestguard.jobs.registry import all_jobs

    jobs = all_jobs()
    assert {*JOBS, "http_fetch", "streaming_dedup_messages", "load_validation_report"} <= set(jobs)
    for job in jobs.values():  # each runs on a session and a folder alone
        required = [p for p in inspect.signature(job).parameters.values() if p.default is p.empty]
        assert len(required) == 2, job
