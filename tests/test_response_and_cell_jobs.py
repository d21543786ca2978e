"""Response and wide-column jobs against plain-Python versions over the whole test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from ingestguard.jobs import cells, responses
from ingestguard.operators.messages import message_json_validation
from tests import plain as ref
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


def _records(folder):
    out = {}
    for resp in ref.rows(folder, "claim_responses"):
        if resp["body"] is None:
            continue
        for i, r in ref.body_records(resp["body"]):
            out[(resp["response_id"], i)] = ref.claim_fields(r)
    return out


def _got_records(spark, folder):
    return {(r.response_id, r.record_index): tuple(r)[2:]
            for r in responses.claim_records_from_responses(spark, folder).collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_claim_records(spark, scale):
    folder = tables(scale)
    assert _got_records(spark, folder) == _records(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine(spark, scale):
    folder = tables(scale)
    recs = _records(folder)
    with_records = {k[0] for k in recs}
    want = {}
    for resp in ref.rows(folder, "claim_responses"):
        b = resp["body"]
        if resp["response_id"] in with_records:
            continue
        if b is not None and ref.strict_json(b) == (True, []):
            continue
        reason = "null_body" if b is None else ("empty" if b.strip(" \t\n\r") == "" else "not_json")
        want[resp["response_id"]] = (resp["url"], resp["http_status"], reason)
    got = {r.response_id: (r.url, r.http_status, r.reason)
           for r in responses.corrupt_response_quarantine(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_duplicates_across_responses(spark, scale):
    folder = tables(scale)
    by_claim = defaultdict(list)
    for (rid, _), f in _records(folder).items():
        if f[0] is not None:
            by_claim[f[0]].append((rid, f))
    want = {c: (len(v), len({rid for rid, _ in v}), len({f for _, f in v}) == 1)
            for c, v in by_claim.items() if len(v) > 1}
    got = {r.claim_id: (r.occurrences, r.responses, r.identical)
           for r in responses.claim_duplicates_across_responses(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_api_topic_reconciliation(spark, scale):
    folder = tables(scale)
    api = Counter(f[0] for f in _records(folder).values() if f[0] is not None)
    topic = Counter()
    for m in ref.distinct_messages(folder):
        if m["topic"] == "claims.ingest":
            problem, doc = ref.strict_object(m["value"])
            if problem is None and isinstance(doc.get("claim_id"), str):
                topic[doc["claim_id"]] += 1
    want = {c: ("api_only", n) for c, n in api.items() if c not in topic}
    want.update({c: ("topic_only", n) for c, n in topic.items() if c not in api})
    got = {r.claim_id: (r.side, r.records)
           for r in responses.api_topic_claim_reconciliation(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_claim_field_pivot_and_explode(spark, scale):
    folder = tables(scale)
    cur = ref.current_cells(folder, "claims_by_field")
    fields = ["policy_no", "people_id", "claim_date", "incident_type", "amount", "currency",
              "status", "adjuster"]
    keys = {k[1] for k in cur}
    want = {}
    for key in keys:
        vals = [ref.text(cur.get(("claims_by_field", key, b"d", f.encode()), (0, 0, None))[2])
                for f in fields]
        src = ref.text(cur.get(("claims_by_field", key, b"m", b"source"), (0, 0, None))[2])
        want[key] = (ref.text(key), *vals, src)
    got = {bytes(r.row_key): tuple(r)[1:] for r in cells.claim_field_pivot(spark, folder).collect()}
    assert got == want
    flat = {(bytes(r.row_key), r.family, r.qualifier): (r.row_key_text, r.value)
            for r in cells.explode_cells(spark, folder).collect()}
    assert flat == {(k[1], ref.text(k[2]), ref.text(k[3])): (ref.text(k[1]), ref.text(v[2]))
                    for k, v in cur.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_qualifier_profile(spark, scale):
    folder = tables(scale)
    prof = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for (t, key, fam, qual), (_, _, v) in ref.current_cells(folder).items():
        p = prof[(t, ref.text(fam), ref.text(qual))]
        p[0].add(key)
        p[1] += v is None
        p[2] += v is not None and len(v) == 0
        p[3] += bool(v) and bool(ref.WHITE_SPACE.match(ref.text(v)))
        p[4] += v == b"null"
    want = {k: (len(p[0]), *p[1:]) for k, p in prof.items()}
    got = {(r.table_name, r.family, r.qualifier): (r.rows, r.null_cells, r.empty_cells,
                                                   r.blank_cells, r.null_text_cells)
           for r in cells.qualifier_profile(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_validate_and_key_collisions(spark, scale):
    folder = tables(scale)
    cur = ref.current_cells(folder)
    keys = defaultdict(set)
    empty = Counter()
    for (t, key, _, _), (_, _, v) in cur.items():
        keys[t].add(key)
        empty[t] += v is None or len(v) == 0
    want, collisions = {}, {}
    for t, ks in keys.items():
        texts = Counter(ref.text(k) for k in ks)
        dup = sum(n - 1 for n in texts.values())
        want[t] = (len(ks), dup, empty[t], dup == 0 and empty[t] == 0)
        collisions.update({(t, x): (n, n - 1) for x, n in texts.items() if n > 1})
    got = {r.table_name: (r.row_count, r.duplicate_keys, r.empty_cells, r.passed)
           for r in cells.wide_column_validate(spark, folder).collect()}
    assert got == want
    got_c = {(r.table_name, r.row_key_text): (r.raw_keys, r.repeats)
             for r in cells.decoded_key_collisions(spark, folder).collect()}
    assert got_c == collisions
    est = {r.table_name: r.estimated_rows for r in cells.approx_distinct_row_keys(spark, folder).collect()}
    assert all(abs(est[t] - len(ks)) <= 0.05 * len(ks) for t, ks in keys.items())


@pytest.mark.parametrize("scale", SCALES)
def test_unstored_messages(spark, scale):
    folder = tables(scale)
    stored = {ref.text(v[2]) for k, v in ref.current_cells(folder, "claims_ingest").items()
              if k[2] == b"cf" and k[3] == b"column" and v[2] is not None}
    want = {(m["partition"], m["offset"]) for m in ref.distinct_messages(folder)
            if m["topic"] == "claims.ingest" and m["value"] is not None
            and ref.text(m["value"]) not in stored}
    got = {(r.partition, r.offset) for r in cells.unstored_messages(spark, folder).collect()}
    assert got == want
