"""Jobs take options and go on in the run folder of an earlier call."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ingestguard.__main__ import main, parse_options
from ingestguard.jobs import people, reports, responses, streams
from ingestguard.jobs.common import run_table, work_database
from ingestguard.plans.loads import fold_sink, sink_rows
from ingestguard.streaming.topics import last_finished_batch
from tests.conftest import tables


def test_stored_cells_are_found_again_by_a_new_catalog(spark, scratch):
    folder, run = tables("sf0.001"), f"{scratch}/run"
    first = streams.streaming_topic_to_wide_column(spark, folder, run).count()
    spark.sql(f"DROP TABLE {work_database(spark)}.{run_table('claims_stream', run)}")  # its files stay
    assert streams.streaming_topic_to_wide_column(spark, folder, run).count() == first > 0


def test_a_stream_goes_on_where_it_was(spark, scratch):
    run = f"{scratch}/run"
    first = streams.streaming_claim_latest_upsert(spark, tables("sf0.001"), run)
    done = last_finished_batch(spark, f"{run}/checkpoint")
    again = streams.streaming_claim_latest_upsert(spark, tables("sf0.001"), run)
    assert done >= 0 and last_finished_batch(spark, f"{run}/checkpoint") == done
    assert sorted(first.collect()) == sorted(again.collect())
    assert last_finished_batch(spark, f"{scratch}/no stream") == -1


def test_a_half_written_batch_is_left_for_the_next_fold(spark, scratch):
    schema = "claim_id string, status string, policy_no string, timestamp timestamp, partition int, offset bigint, messages bigint, batch_id bigint"
    batch = lambda claims, number: spark.createDataFrame([(c, "open", None, None, 0, number, 1, number) for c in claims], schema)
    name = f"{work_database(spark)}.{run_table('folded', scratch)}"
    half = batch("ab", 0).unionByName(batch("a", 1))
    assert fold_sink(half, name, f"{scratch}/1", through=0).agg(F.sum("messages")).first()[0] == 2
    whole = half.unionByName(batch("b", 1))
    assert sink_rows(whole, name).agg(F.sum("messages")).first()[0] == 4
    folded = fold_sink(whole, name, f"{scratch}/2", through=1)
    assert sorted((r.claim_id, r.messages) for r in folded.collect()) == [("a", 2), ("b", 2)]


def test_reports_pile_up_but_each_call_returns_its_own(spark, scratch):
    for calls in (1, 2):
        assert reports.load_validation_report(spark, tables("sf0.001"), run_folder=scratch).count() == 9
        assert spark.read.parquet(f"{scratch}/reports").count() == 9 * calls


def test_pages_are_fetched_and_ingested_by_name(spark, scratch, capsys):
    with open(f"{scratch}/page", "w") as page:  # a made-up page of two claims
        json.dump([{"claim_id": "a"}, {"claim_id": "b"}], page)
    with open(f"{scratch}/urls", "w") as urls:
        urls.write(f"file://{scratch}/page\n\nfile://{scratch}/gone\n")
    for run in (1, 2):  # the second run goes on top of the first
        assert main(["url_claims_ingest", tables("sf0.001"), "--set", f"urls={scratch}/urls", "--set", "topic=pages",
                     "--set", f"run_folder={scratch}/run", "--out", f"{scratch}/report{run}"]) == 0
        report = spark.read.parquet(f"{scratch}/report{run}").first()
        assert (report.urls, report.failed_urls, report.fetched_rows, report.topic_rows, report.passed) == (2, 1, 2, 2 * run, True)


def test_options_have_types_and_names(spark):
    folder = tables("sf0.001")
    assert parse_options(people.filtered_count, ["threshold=20"]) == {"threshold": 20}
    assert parse_options(reports.load_validation_report, ["fail=true"]) == {"fail": True}
    for job, bad in ((people.filtered_count, "treshold=1"), (people.row_count, "x"), (people.filtered_count, "threshold=x"),
                     (reports.load_validation_report, "fail=yes"), (responses.api_claims_ingest, "topic")):
        with pytest.raises(ValueError):
            parse_options(job, [bad])
    want = spark.read.parquet(f"{folder}/people_warehouse.parquet").where("people_id > 20").count()
    assert people.filtered_count(spark, folder, threshold=20).first()[0] == want
