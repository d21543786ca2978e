"""JSON encoding round trip, URL fetching and message storage against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ingestguard.jobs import people, topics
from tests import plain as ref
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_to_json_round_trip(spark, scale):
    folder = tables(scale)
    source = {r["people_id"]: r for r in ref.rows(folder, "people")}
    got = people.rows_to_json(spark, folder).collect()
    assert len(got) == len(source)
    for r in got:
        doc = json.loads(r.value)
        row = source[r.people_id]
        assert list(doc) == [k for k, v in row.items() if v is not None]
        for k, v in doc.items():
            want = row[k]
            if isinstance(want, dt.datetime):
                assert dt.datetime.fromisoformat(v) == want
            elif isinstance(want, dt.date):
                assert v == want.isoformat()
            else:
                assert v == want


def test_stored_cells(spark):
    folder = tables("odd")
    want = set()
    for m in ref.distinct_messages(folder):
        if m["topic"] != "claims.ingest" or m["value"] is None:
            continue
        text = ref.text(m["value"])
        millis = (m["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        key = f"{millis}-{ref.java_hash(text)}-{m['partition']}-{m['offset']}".encode()
        want.add((key, b"cf", b"column", millis, 1, text.encode()))
    got = {(bytes(r.row_key), bytes(r.family), bytes(r.qualifier), r.ts, r.seq, bytes(r.value))
           for r in topics.wide_column_put(spark, folder).collect()}
    assert got == want
