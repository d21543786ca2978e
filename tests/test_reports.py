"""Stored reports of checks and of repeated ingests."""

from __future__ import annotations

from ingestguard.jobs import people, reports, responses
from tests.conftest import tables


def test_validation_report_repeats_the_checks(spark):
    folder = tables("sf0.001")
    found = {(r.check_name, r.subject): (r.defects, r.passed) for r in reports.load_validation_report(spark, folder).collect()}
    assert len(found) == 9
    difference = abs(people.full_load_count_check(spark, folder).first().difference)
    assert found["full_load_count_check", "people_warehouse"] == (difference, difference == 0)
    keys = people.people_key_reconciliation(spark, folder).count()
    assert found["people_key_reconciliation", "people_warehouse"] == (keys, keys == 0)


def test_each_ingest_adds_one_report(spark):
    first, second = responses.ingest_stage_audit(spark, tables("sf0.001")).orderBy("run_id").collect()
    assert (first.run_id, second.run_id) == (1, 2) and first.run_at < second.run_at
    assert first.passed and second.passed and first.fetched_rows == second.fetched_rows
    assert second.topic_rows - first.topic_rows == second.stored_rows - first.stored_rows == first.fetched_rows
