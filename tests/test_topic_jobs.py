"""Topic jobs against plain-Python versions over the whole test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ingestguard.jobs import topics
from tests import plain as ref
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


def test_hash_vectors(spark):
    from pyspark.sql import functions as F

    from ingestguard.functions.text import java_string_hash

    vectors = {"": 0, "hello": 99162322, "Aa": 2112, "BB": 2112, '{"a":"Aa"}': -667080917,
               "é": 233, "\U0001F600": 1772899, "polygenelubricants": -2147483648}
    df = spark.createDataFrame([(k,) for k in vectors] + [(None,)], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash(F.col("s")).alias("h")).collect()}
    assert got.pop(None) is None
    assert got == vectors
    assert all(ref.java_hash(k) == v for k, v in vectors.items())


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_row_keys(spark, scale):
    folder = tables(scale)
    msgs = ref.distinct_messages(folder)
    want_text = {(m["topic"], m["partition"], m["offset"]): ref.text(m["value"]) for m in msgs}
    got_text = {(r.topic, r.partition, r.offset): r.message
                for r in topics.decode_messages(spark, folder).collect()}
    assert got_text == want_text
    want_keys = {}
    for m in msgs:
        t = ref.text(m["value"])
        h = ref.java_hash(t) if t is not None else None
        ts = m["timestamp"]
        millis = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        want_keys[(m["topic"], m["partition"], m["offset"])] = (h, None if t is None else f"{millis}-{h}")
    got_keys = {(r.topic, r.partition, r.offset): (r.hash, r.row_key)
                for r in topics.message_row_key(spark, folder).collect()}
    assert got_keys == want_keys


@pytest.mark.parametrize("scale", SCALES)
def test_message_json_validation(spark, scale):
    folder = tables(scale)
    want = {}
    for m in ref.distinct_messages(folder):
        problem, _ = ref.strict_object(m["value"])
        if problem:
            want[(m["topic"], m["partition"], m["offset"])] = problem
    got = {(r.topic, r.partition, r.offset): r.problem
           for r in topics.message_json_validation(spark, folder).collect()}
    assert got == want


def _claims(folder):
    for m in ref.distinct_messages(folder):
        if m["topic"] != "claims.ingest":
            continue
        problem, doc = ref.strict_object(m["value"])
        if problem is None:
            yield m, doc


@pytest.mark.parametrize("scale", SCALES)
def test_claim_latest_state(spark, scale):
    folder = tables(scale)
    best, counts = {}, Counter()
    for m, doc in _claims(folder):
        cid = doc.get("claim_id")
        if not isinstance(cid, str):
            continue
        counts[cid] += 1
        pos = (m["timestamp"], m["partition"], m["offset"])
        if cid not in best or pos > best[cid][0]:
            s = doc.get("status")
            p = doc.get("policy_no")
            best[cid] = (pos, s if isinstance(s, str) else None, p if isinstance(p, str) else None)
    want = {c: (s, p, pos[0].replace(tzinfo=None), pos[1], pos[2], counts[c])
            for c, (pos, s, p) in best.items()}
    got = {r.claim_id: (r.status, r.policy_no, r.timestamp, r.partition, r.offset, r.messages)
           for r in topics.claim_latest_state(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_claim_messages_parsed(spark, scale):
    folder = tables(scale)

    def s(doc, k):
        v = doc.get(k)
        return v if isinstance(v, str) else None

    want = {}
    for m, doc in _claims(folder):
        pid = doc.get("people_id")
        amount = doc.get("amount")
        want[(m["partition"], m["offset"])] = (
            s(doc, "claim_id"), s(doc, "policy_no"),
            pid if isinstance(pid, int) and not isinstance(pid, bool) else None,
            s(doc, "status"), s(doc, "currency"),
            round(float(amount), 2) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None)
    got = {(r.partition, r.offset): (r.claim_id, r.policy_no, r.people_id, r.status, r.currency,
                                     None if r.amount is None else round(float(r.amount), 2))
           for r in topics.claim_messages_parsed(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_summaries_within_bounds(spark, scale):
    folder = tables(scale)
    msgs = ref.distinct_messages(folder)
    by_topic = defaultdict(list)
    for m in msgs:
        by_topic[m["topic"]].append(m)
    values = {r.topic: r for r in topics.approx_distinct_message_values(spark, folder).collect()}
    for t, ms in by_topic.items():
        vals = [m["value"] for m in ms if m["value"] is not None]
        assert values[t].messages == len(vals)
        assert abs(values[t].estimated_values - len(set(vals))) <= 0.05 * len(set(vals))
    heavy = defaultdict(dict)
    for r in topics.approx_top_message_keys(spark, folder).collect():
        heavy[r.topic][bytes(r.key)] = r.estimated_messages
    for t, ms in by_topic.items():
        counts = Counter(m["key"] for m in ms if m["key"] is not None)
        n = len(ms)
        for k, c in counts.items():
            if c >= 0.01 * n:
                assert k in heavy[t], (t, k, c, n)
                assert abs(heavy[t][k] - c) <= 0.05 * c
        for k in heavy[t]:
            assert counts[k] >= 0.005 * n
    sizes = {r.topic: r for r in topics.approx_message_size_quantiles(spark, folder).collect()}
    for t, ms in by_topic.items():
        sz = sorted(len(m["value"]) for m in ms if m["value"] is not None)
        n = len(sz)
        row = sizes[t]
        assert row.messages == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(sz) if v == got]
            assert ranks and min(abs(r - rank) for r in ranks) <= 0.01 * n + 1
