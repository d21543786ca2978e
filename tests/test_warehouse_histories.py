"""Snapshots, claim loads, folded sinks and consumer lag on small made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ingestguard.jobs import people as jobs
from ingestguard.operators.messages import topic_consumer_lag
from ingestguard.operators.people import PEOPLE_COLUMNS, change_capture
from ingestguard.plans import loads
from ingestguard.sources.topics import MESSAGE_SCHEMA
from tests.conftest import tables

PEOPLE = ("people_id bigint, first_name string, last_name string, email string, phone string, birth_date date, "
          "city string, country_code string, policy_no string, created_at timestamp, updated_at timestamp")
THEN = dt.datetime(2026, 1, 1)
MAY, JUNE, JULY = (dt.date(2026, m, 1) for m in (5, 6, 7))


def persons(spark, *rows):
    return spark.createDataFrame([(i, name, None, None, None, None, city, "GB", None, THEN, THEN)
                                  for i, name, city in rows], PEOPLE)


def new_name():
    return f"default.t_{uuid.uuid4().hex}"


def test_changes_between_snapshots(spark):
    before = persons(spark, (1, "Ana", None), (2, "Bo", "x"), (3, "Cy", "x"))
    after = persons(spark, (1, "Ana", None), (2, "bo", ""), (4, "Di", None))
    found = {r.people_id: (r.change, r.changed_columns, r.first_name) for r in change_capture(before, after).collect()}
    assert found == {2: ("update", ["city", "first_name"], "bo"), 3: ("delete", [], "Cy"), 4: ("insert", [], "Di")}


def test_history_closes_and_opens_versions(spark, scratch):
    name = new_name()
    days = [(MAY, [(1, "Ana", None), (2, "Bo", "x")]), (JUNE, [(1, "Ana", ""), (3, "Cy", "x")]),
            (JULY, [(1, "Ana", ""), (2, "Bo", "x"), (3, "Cy", "x")])]
    for day, rows in days:
        loads.people_history_load(persons(spark, *rows), day, name, f"{scratch}/{day}")

    def versions():
        return sorted((r.people_id, r.valid_from, r.valid_to, r.is_current) for r in spark.table(name).collect())

    want = [(1, MAY, JUNE, False), (1, JUNE, None, True), (2, MAY, JUNE, False), (2, JULY, None, True), (3, JUNE, None, True)]
    assert versions() == want
    loads.people_history_load(persons(spark, *days[-1][1]), JULY, name, f"{scratch}/again")
    assert versions() == want
    with pytest.raises(ValueError):
        loads.people_history_load(persons(spark), MAY, name, f"{scratch}/late")


def test_history_holds_both_snapshots(spark):
    folder = tables("sf0.01")
    history = jobs.people_history_load(spark, folder)
    for part, snapshot in (("is_current", "people"), ("valid_from = DATE'2026-06-15'", "people_previous")):
        rows = history.where(part).select(*PEOPLE_COLUMNS)
        stored = spark.read.parquet(f"{folder}/{snapshot}.parquet").select(*PEOPLE_COLUMNS)
        assert rows.exceptAll(stored).isEmpty() and stored.exceptAll(rows).isEmpty()


def test_a_claim_moves_over_once_its_person_is_loaded(spark, scratch):
    values = [b'{"claim_id":"A","people_id":1,"status":"open"}', b'{"claim_id":"A","people_id":2,"status":"paid"}',
              b'{"claim_id":"B"}', b'{"claim_id":"C","people_id":1}']
    messages = spark.createDataFrame([(None, v, "claims.ingest", 0, i, THEN, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    loaded, waiting = new_name(), new_name()

    def load(step, *rows):
        out = loads.claims_warehouse_load(messages, persons(spark, *rows), loaded, waiting, f"{scratch}/{step}")
        assert out.count() == 3
        return [sorted((r.claim_id, r.person_city) for r in spark.table(t).collect()) for t in (loaded, waiting)]

    assert load("first", (1, "Ana", "x"), (1, "Ana", "x")) == [[("C", "x")], [("A", None), ("B", None)]]
    both = [[("A", None), ("C", "x")], [("B", None)]]
    assert load("second", (1, "Ana", "x"), (2, "Bo", None)) == both
    assert load("third", (1, "Ana", "x"), (2, "Bo", None)) == both


def test_folding_in_steps_equals_folding_at_once(spark, scratch):
    def state(batch, claim, status, hour, offset, messages):
        return batch, claim, status, "P", THEN + dt.timedelta(hours=hour), 0, offset, messages

    rows = [state(1, "A", "open", 5, 9, 2), state(1, "A", "open", 5, 9, 2), state(2, "A", "old", 1, 3, 1),
            state(2, "B", "open", 1, 4, 1), state(3, "B", None, 2, 5, 4)]
    schema = ("batch_id bigint, claim_id string, status string, policy_no string, timestamp timestamp, "
              "partition int, offset bigint, messages bigint")
    name = new_name()
    for last in (1, 2, 3, 3):
        sink = spark.createDataFrame([r for r in rows if r[0] <= last], schema)
        folded = loads.fold_sink(sink, name, f"{scratch}/{uuid.uuid4().hex}")
    assert sorted((r.claim_id, r.status, r.offset, r.messages, r.batch_id) for r in folded.collect()) == [
        ("A", "open", 9, 3, 2), ("B", None, 5, 5, 3)]


def test_lag_after_a_rewind_and_without_commits(spark):
    messages = spark.createDataFrame([(None, None, "t", 0, o, THEN, 0) for o in (1, 2, 2, 5, 9)]
                                     + [(None, None, "t", 1, 7, THEN, 0)], MESSAGE_SCHEMA)
    hours = [THEN + dt.timedelta(hours=h) for h in range(3)]
    commits = spark.createDataFrame(
        [("g", "t", 0, 10, hours[0]), ("g", "t", 0, 2, hours[1]), ("h", "t", 0, 6, hours[0]), ("h", "t", 0, None, hours[2]),
         ("h", "gone", 3, 4, hours[0])],
        "consumer_group string, topic string, partition int, committed_offset bigint, committed_at timestamp")
    found = {tuple(r)[:3]: (r.committed_offset, r.latest_offset, r.lag, r.unread_messages)
             for r in topic_consumer_lag(commits, messages).collect()}
    assert found == {("g", "t", 0): (2, 9, 8, 3), ("g", "t", 1): (None, 7, None, 1), ("h", "t", 0): (None, 9, None, 4),
                     ("h", "t", 1): (None, 7, None, 1), ("h", "gone", 3): (4, None, None, 0)}
