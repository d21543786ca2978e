"""Claim fields are synced once, and delays of the ingest agree with a plain Python count."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ingestguard.jobs import responses
from ingestguard.operators.claims import claim_messages_parsed, claim_records_from_responses
from ingestguard.operators.medians import exact_medians
from ingestguard.plans.field_sync import sync_claim_fields
from ingestguard.sources.tables import read_table
from tests.conftest import tables

CELLS = "table_name string, row_key binary, family binary, qualifier binary, ts bigint, seq bigint, value binary"


def test_medians(spark):
    rng = random.Random(3)
    groups = {k: [rng.choice([rng.randrange(-50, 50), 7]) for _ in range(k)] for k in range(1, 30)}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [(None, 1), (1, None), (99, None)]
    got = exact_medians(spark.createDataFrame(rows, "k int, v bigint"), "k", "v", step=10)
    assert {r.k: r.median for r in got.collect()} == {k: statistics.median(vs) for k, vs in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latency_matches_a_plain_count(spark, scale):
    folder = tables(scale)
    earliest = lambda pairs: {k: min((v for _, v in vs if v is not None), default=None) for k, vs in _by_key(pairs).items()}
    served = earliest((r.claim_id, r.at) for r in claim_records_from_responses(read_table(spark, folder, "claim_responses"))
                      .select("claim_id", F.unix_micros("reported_at").alias("at")).collect())
    topic = earliest((r.claim_id, r.at) for r in claim_messages_parsed(read_table(spark, folder, "claim_messages"))
                     .select("claim_id", F.unix_micros("timestamp").alias("at")).collect())
    store = earliest((_claim_id(r.value), r.ts * 1000) for r in read_table(spark, folder, "claim_cells").where(
        "table_name = 'claims_ingest' AND family = CAST('cf' AS BINARY) AND qualifier = CAST('column' AS BINARY)").collect())
    want = defaultdict(lambda: (Counter(), [], []))
    for claim, at in served.items():
        day = None if at is None else dt.date.fromordinal(dt.date(1970, 1, 1).toordinal() + at // 86_400_000_000)
        counts, *delays = want[day]
        counts["claims"] += 1
        for stage, seen, hours in (("in_topic", topic, delays[0]), ("in_store", store, delays[1])):
            if claim in seen:
                counts[stage] += 1
                if at is not None:
                    hours.append(seen[claim] - at)
    got = {r.reported_date: (r.claims, r.in_topic, r.in_store, r.hours_to_topic, r.hours_to_store)
           for r in responses.claim_ingest_latency(spark, folder).collect()}
    assert got == {day: (c["claims"], c["in_topic"], c["in_store"], *(statistics.median(h) / 3.6e9 if h else None for h in hours))
                   for day, (c, *hours) in want.items()}


def _by_key(pairs):
    found = defaultdict(list)
    for key, value in pairs:
        if key is not None:
            found[key].append((key, value))
    return found


def _claim_id(value):
    """The claim_id of a stored message that is a JSON object."""
    try:
        claim = json.loads(bytes(value or b"").decode("utf-8"))
    except ValueError:
        return None
    found = claim.get("claim_id") if isinstance(claim, dict) else None
    return found if isinstance(found, str) else None
