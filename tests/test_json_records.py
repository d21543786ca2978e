"""Schema inference over JSON documents."""

from __future__ import annotations

from ingestguard.operators.json_records import field_summary, json_infer_records


def _run(spark, bodies, schema=None):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    return json_infer_records(df, "body", schema)


def test_array_elements_and_widening(spark):
    out = _run(spark, ['[{"b":1,"a":"x"},{"b":2.5,"c":null}]'])
    assert out.columns == ["a", "b", "c"]
    rows = sorted(((r.a, float(r.b), r.c) for r in out.collect()), key=repr)
    assert rows == sorted([(None, 2.5, None), ("x", 1.0, None)], key=repr)
    assert dict(out.dtypes)["c"] == "string"


def test_number_and_text_become_text(spark):
    out = _run(spark, ['[{"a":1},{"a":"x"}]'])
    assert dict(out.dtypes)["a"] == "string"
    assert sorted(r.a for r in out.collect()) == ["1", "x"]


def test_object_is_one_record(spark):
    out = _run(spark, ['{"data":[{"a":1},{"a":2}]}'])
    assert out.count() == 1
    assert out.dtypes == [("data", "array<struct<a:bigint>>")]


def test_empty_documents_give_nothing_and_bad_ones_are_kept(spark):
    assert _run(spark, ["[]", ""]).count() == 0
    # Made-up error page and a body of two objects on lines.
    out = _run(spark, ["<html>", '{"a":1}\n{"a":2}', '{"a":3}'])
    rows = sorted(((r.a, r._corrupt_record) for r in out.collect()), key=repr)
    assert rows == sorted([(3, None), (None, "<html>"), (None, '{"a":1}\n{"a":2}')], key=repr)


def test_given_schema(spark):
    out = _run(spark, ['[{"a":1,"z":true}]'], "struct<a: bigint>")
    assert [tuple(r) for r in out.collect()] == [(1,)]


def test_any_valid_json_gives_a_table_that_can_be_written(spark, scratch):
    bodies = ['[{"a":1,"A":"x","e":{},"n":100.0,"m":1,"o":{"b":1,"B":2}},{"a":2,"n":7,"m":2.5,"o b,c: d":{"x y":1}}]',
              '{"A":"y","l":[{"p":1},{"p":1.5}],"v":null,"w":[1,"x"]}']
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    json_infer_records(frame).write.parquet(f"{scratch}/records")
    stored = spark.read.parquet(f"{scratch}/records")
    types = dict(stored.dtypes)
    assert sorted((r["a_"], r["A"]) for r in stored.collect() if r["a_"] is not None) == [(1, "x"), (2, None)]
    assert (types["n"], types["m"], types["l"], types["v"]) == ("double", "double", "array<struct<p:double>>", "string")
    listed = {r.field: r.type for r in field_summary(frame).collect()}
    assert (listed["a"], listed["A"], listed["e"], listed["n"], listed["m"], listed["v"]) == (
        "bigint", "string", "struct", "double", "double", "string")
