"""Property tests: the string hash and the removal of null members on generated input."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestguard.functions.text import java_string_hash, strip_null_members
from tests.plain import java_hash

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=10, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_hash_matches_a_plain_loop(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.h for r in df.select(java_string_hash(F.col("s")).alias("h")).collect()]
    assert got == [java_hash(t) for t in texts]


KEYS = st.text(alphabet=st.sampled_from('ab"\\:,{}[] nul'), min_size=1, max_size=6)
LEAVES = st.none() | st.booleans() | st.integers(-10**6, 10**6) | TEXT
DOCS = st.recursive(LEAVES, lambda inner: st.lists(inner, max_size=4)
                    | st.dictionaries(KEYS, inner, max_size=4), max_leaves=20)


def _strip(v):
    if isinstance(v, dict):
        return {k: _strip(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_strip(x) for x in v]
    return v


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dictionaries(KEYS, DOCS, max_size=5), min_size=1, max_size=20))
def test_null_members_removed_at_every_depth(spark, docs):
    texts = [json.dumps(d, separators=(",", ":"), ensure_ascii=False) for d in docs]
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    got = [json.loads(r.r) for r in df.select(strip_null_members("j").alias("r")).collect()]
    assert got == [_strip(d) for d in docs]
