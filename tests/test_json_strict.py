"""Strict JSON recognition: exactly one JSON value, white space around it allowed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ingestguard.functions.text import (accept_repeated_names, json_kind, strict_json, strip_null_members,
                                        with_json_document)

# Texts made up for the test; the second item says whether the text is exactly one JSON value.
CASES = [
    ('{"a":1}', True),
    ('  {"a":1}\n', True),
    ('[1,2]', True),
    ("[]", True),
    ('"x"', True),
    ("null", True),
    ("0", True),
    ('{"a":1} x', False),
    ('{"a":1}\n{"a":2}', False),
    ('{"a":1}{"b":2}', False),
    ("1],[2", False),
    ("1,0],[", False),
    ("1,2", False),
    ("", False),
    ("   ", False),
    ('[{"claim_id": "CLM-1"', False),
    ("<html><body>503</body></html>", False),
    ('{"a":NaN}', False),
    ("{'a':1}", False),
    ('{"a":1,}', False),
    ("01", False),
    ('{"a":1,"a":2}', True),
]


def test_exactly_one_value(spark):
    accept_repeated_names(spark)
    df = spark.createDataFrame([(t, ok) for t, ok in CASES], "t string, ok boolean")
    got = df.select("t", "ok", strict_json(F.col("t")).isNotNull().alias("parsed")).collect()
    wrong = [(r.t, r.ok) for r in got if r.parsed != r.ok]
    assert not wrong, wrong


def test_staged_parse_agrees_with_column_parse(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES] + [(None,)], "t string")
    staged = with_json_document(df, "t", "doc", "kind").select(
        "t", F.col("doc").isNotNull().alias("a"), "kind")
    direct = df.select("t", strict_json(F.col("t")).isNotNull().alias("a"),
                       json_kind(F.col("t"), strict_json(F.col("t"))).alias("kind"))
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_kinds(spark):
    df = spark.createDataFrame([(' {"a":1}',), ("[1]",), ("3",), ("x",)], "t string")
    kinds = [r.k for r in df.select(json_kind(F.col("t"), strict_json(F.col("t"))).alias("k")).collect()]
    assert kinds == ["object", "array", "scalar", None]


@pytest.mark.parametrize("doc", [
    {"a": None, "b": 1, "c": {"z": None, "y": 'é"q:null,'}, "d": [None, 1], "e": None},
    {"a": None},
    {"x": {"p": None}},
    {"notes": "word " * 50000, "k": None, "esc": "\\\"null\\"},
])
def test_strip_null_members_matches_python(spark, doc):
    def strip(v):
        if isinstance(v, dict):
            return {k: strip(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [strip(x) for x in v]
        return v

    text = json.dumps(doc, separators=(",", ":"), ensure_ascii=False)
    out = spark.createDataFrame([(text,)], "j string").select(strip_null_members("j").alias("r")).first().r
    assert json.loads(out) == strip(doc)
