"""Edge cases of the operators on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestguard.functions.text import utf8_text
from ingestguard.operators import cells as cell_ops
from ingestguard.operators.messages import duplicate_keys, topic_offset_gaps, out_of_order_messages
from ingestguard.operators.ordinals import with_ordinal
from ingestguard.operators.transforms import filter_above_key, rename_with_suffix, row_key_text
from ingestguard.plans.checks import LoadCheckFailed, assert_passed, count_report, wide_column_validate

CELLS = "table_name string, row_key binary, family binary, qualifier binary, ts bigint, seq bigint, value binary"
MESSAGES = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int")


def test_rename_never_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "a int, a_new int")
    assert rename_with_suffix(df).columns == ["a_new", "a_new_new"]


def test_filter_is_strict_and_drops_nulls(spark):
    df = spark.createDataFrame([(13,), (14,), (15,), (None,)], "k bigint")
    assert [r.k for r in filter_above_key(df, "k", 14).collect()] == [15]


def test_filter_reaches_the_parquet_scan(spark, scratch):
    spark.createDataFrame([(i,) for i in range(30)], "people_id bigint").write.parquet(f"{scratch}/p")
    plan = filter_above_key(spark.read.parquet(f"{scratch}/p"), "people_id", 14)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(people_id), GreaterThan(people_id,14)]" in plan


def test_count_report(spark):
    empty = spark.createDataFrame([], "k int")
    assert count_report(empty, empty).first().asDict() == {
        "source_count": 0, "target_count": 0, "difference": 0, "passed": True}
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (3,)], "k int")
    assert count_report(a, b).first().passed
    c = spark.createDataFrame([(1,)], "k int")
    report = count_report(a, c)
    assert tuple(report.first()) == (2, 1, 1, False)
    try:
        assert_passed(report)
        raise AssertionError("a failed check must raise")
    except LoadCheckFailed:
        pass


def test_utf8_replacement(spark):
    df = spark.createDataFrame([(bytes.fromhex("61ff"),), (bytes.fromhex("fffe"),), (None,)], "b binary")
    assert [r.t for r in df.select(utf8_text("b").alias("t")).collect()] == ["a�", "��", None]


def test_null_message_gives_null_key(spark):
    df = spark.createDataFrame([(None, 5)], "m string, ms bigint")
    assert df.select(row_key_text(F.col("ms"), F.col("m")).alias("k")).first().k is None


def test_duplicate_keys_counts_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [("a", 3, 2)]
    raw = spark.createDataFrame([(bytes.fromhex("61ff"),), (bytes.fromhex("61fe"),)], "k binary")
    assert duplicate_keys(raw, ["k"]).count() == 0


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_greatest_seq_wins_and_empty_cells(spark):
    t = "t"
    rows = [(t, b"r1", b"d", b"q", 5, 1, b"old"), (t, b"r1", b"d", b"q", 5, 2, b"new"),
            (t, b"r2", b"d", b"a", 1, 1, None), (t, b"r2", b"d", b"b", 1, 1, b""),
            (t, b"r2", b"d", b"c", 1, 1, b" "), (t, b"r2", b"d", b"e", 1, 1, b"null")]
    cur = {(bytes(r.row_key), bytes(r.qualifier)): r.value
           for r in cell_ops.current_cells(_cells(spark, rows)).collect()}
    assert cur[(b"r1", b"q")] == b"new"
    empty = {(r.row_number, bytes(r.row_key), r.qualifier)
             for r in cell_ops.empty_cells(_cells(spark, rows)).collect()}
    assert empty == {(2, b"r2", "a"), (2, b"r2", "b")}
    report = wide_column_validate(_cells(spark, rows)).first()
    assert (report.row_count, report.duplicate_keys, report.empty_cells, report.passed) == (2, 0, 2, False)


def test_scan_order_is_unsigned_bytes(spark):
    keys = [bytes.fromhex(h) for h in ("ff", "01", "80", "7f")] + [b"9", b"10", b"1"]
    rows = [("t", k, b"d", b"q", 1, 1, b"v") for k in keys]
    got = [bytes(r.row_key) for r in
           cell_ops.scan_ordinal(_cells(spark, rows)).orderBy("row_number").collect()]
    assert got == sorted(keys)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=4), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=9))
def test_ordinal_matches_a_global_row_number(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    got = {bytes(r.k): r.n for r in with_ordinal(df, ["k"], "n", partitions=parts).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 200)), min_size=0, max_size=80))
def test_grouped_ordinal(spark, pairs):
    df = spark.createDataFrame(pairs, "g int, v int")
    got = sorted((r.g, r.v, r.n) for r in with_ordinal(df, ["v"], "n", group_by=["g"], partitions=4).collect())
    want = []
    for g in sorted({g for g, _ in pairs}):
        vs = sorted(v for gg, v in pairs if gg == g)
        want += [(g, v, i + 1) for i, v in enumerate(vs)]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None)
@given(st.sets(st.integers(0, 60), min_size=0, max_size=40), st.integers(2, 16))
def test_offset_gaps_and_late_messages_across_blocks(spark, offsets, block):
    base = dt.datetime(2026, 1, 1)
    offs = sorted(offsets)
    times = {o: base + dt.timedelta(seconds=(o * 7919) % 97) for o in offs}
    rows = [(None, b"v", "t", 0, o, times[o], 0) for o in offs]
    df = spark.createDataFrame(rows, MESSAGES)
    gaps = sorted((r.gap_start, r.gap_end) for r in topic_offset_gaps(df, block).collect())
    want = [(a + 1, b - 1) for a, b in zip(offs, offs[1:]) if b - a > 1]
    assert gaps == want
    late = sorted(r.offset for r in out_of_order_messages(df, block).collect())
    want_late = [o for i, o in enumerate(offs) if i and times[o] < max(times[p] for p in offs[:i])]
    assert late == want_late


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=0, max_size=50), st.integers(1, 7))
def test_row_ordinal_is_dense(spark, values, parts):
    from ingestguard.operators.ordinals import with_row_ordinal

    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = with_row_ordinal(df, "n", 0).collect()
    assert sorted(r.n for r in got) == list(range(len(values)))
    assert sorted(r.v for r in got) == sorted(values)


def test_filtered_count_through_sql(spark, scratch):
    from ingestguard.plans.checks import filtered_count, filtered_count_sql
    from ingestguard.sources.catalog import table_overwrite

    df = spark.createDataFrame([(13,), (14,), (15,), (None,), (15,)], "people_id bigint")
    spark.sql("CREATE DATABASE IF NOT EXISTS test_db")
    table_overwrite(df, "test_db.counted", f"{scratch}/t")
    assert filtered_count_sql(spark, "test_db.counted", "people_id", 14).first()["count"] == 2
    assert filtered_count(df, F.col("people_id") > 14).first()["count"] == 2
    assert filtered_count(df).first()["count"] == 5


def test_flattening_a_scan_equals_decoding_current_cells(spark):
    t = "t"
    rows = [(t, b"r1", b"d", b"q", 5, 1, b"old"), (t, b"r1", b"d", b"q", 5, 2, b"n\xffew"),
            (t, b"r\xfe2", b"d", b"a", 1, 1, None), (t, b"r\xfe2", b"m", b"b", 1, 1, b"")]
    cells = _cells(spark, rows)
    flat = cell_ops.explode_cells(cell_ops.wide_column_scan(cells))
    direct = cell_ops.current_cells_text(cells)
    cols = ["table_name", "row_key", "row_key_text", "family", "qualifier", "value"]
    assert sorted(map(tuple, flat.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, direct.select(*cols).collect()), key=repr)
