"""Loads that stop or fail midway leave readers on the old rows and are finished by the next run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ingestguard.jobs.common import new_table_name
from ingestguard.operators.people import range_differences
from ingestguard.plans import loads
from ingestguard.sources.jdbc import balanced_ranges, range_rows


def people(spark, *rows):
    return spark.createDataFrame([(i, city, f"2026-01-{day:02} 12:00:00") for i, city, day in rows],
                                 "people_id bigint, city string, at string").select(
        "people_id", "city", F.col("at").cast("timestamp").alias("updated_at"))


def test_a_failed_load_keeps_the_mark(spark, scratch, monkeypatch):
    name = new_table_name(spark, "t")
    load = lambda source, folder: sorted((r.people_id, r.city, r.load_number) for r in loads.watermark_load(
        source, name, f"{name}_marks", f"{scratch}/{folder}").collect())
    assert load(people(spark, (1, "a", 1), (2, "b", 5)), 1) == [(1, "a", 1), (2, "b", 1)]
    later = people(spark, (1, "ignored", 5), (2, "c", 6), (3, "d", 7))
    whole = loads.count_report
    monkeypatch.setattr(loads, "count_report", lambda s, t: whole(s, t.limit(1)))  # as if a row were lost
    with pytest.raises(loads.LoadCheckFailed):
        load(later, 2)
    assert spark.table(name).count() == 2 and spark.table(f"{name}_marks").count() == 1
    monkeypatch.undo()
    expected = [(1, "a", 1), (2, "c", 2), (3, "d", 2)]
    assert load(later, 3) == load(later, 4) == expected
    assert spark.table(f"{name}_marks").count() == 2


def test_a_copy_with_lost_rows_is_not_published(spark, scratch):
    name, source = new_table_name(spark, "t"), people(spark, (1, "a", 1), (2, "b", 2))
    assert tuple(loads.publish_checked(source, source, name, f"{scratch}/1").first()) == (2, 2, True, 2)
    assert tuple(loads.publish_checked(source.limit(1), source, name, f"{scratch}/2").first()) == (2, 1, False, 2)
    assert tuple(loads.publish_checked(source.limit(0), source.limit(0), name, f"{scratch}/3").first()) == (0, 0, True, 0)


@pytest.mark.parametrize("keys", [[None] * 50 + [7] * 300 + list(range(10 ** 9, 10 ** 9 + 500)), [None, None], [5], [],
                                  [i ** 4 for i in range(1000)]])
def test_ranges_hold_every_row_once_in_near_equal_parts(spark, keys):
    table = spark.createDataFrame([(k,) for k in keys], "id bigint")
    ranges = balanced_ranges(table, "id", 8)
    rows = range_rows(table, ranges).orderBy("range_id").collect()
    assert [table.where(p).count() for p in ranges.predicates()] == [r.rows for r in rows]
    assert sum(r.rows for r in rows) == len(keys) and len(rows) <= 8
    assert max(r.rows for r in rows) <= 1.5 * len(keys) / 8 + max((keys.count(k) for k in set(keys)), default=0)


def test_checksums_find_each_kind_of_difference(spark):
    source = spark.range(0, 3_000_000, 1000).select(F.col("id").alias("k"), F.lit("x").alias("v"), F.lit(None).cast("string").alias("w"))
    target = source.where("k != 5000").withColumn("v", F.when(F.col("k") == 2_000_000, "y").otherwise(F.col("v")))
    target = target.withColumn("w", F.when(F.col("k") == 7000, "x")).withColumn(
        "v", F.when(F.col("k") == 7000, None).otherwise(F.col("v")))  # a value that moved to another column
    target = target.unionByName(target.where("k = 9000")).unionByName(spark.createDataFrame([(None, "x", None), (17, "x", None)],
                                                                                          "k bigint, v string, w string"))
    found = {tuple(r) for r in range_differences(source, target, "k", ["v", "w"]).collect()}
    assert found == {(5000, 1, 0, "missing"), (2_000_000, 1, 1, "changed"), (7000, 1, 1, "changed"),
                     (9000, 1, 2, "repeated"), (None, 0, 1, "extra"), (17, 0, 1, "extra")}
    assert range_differences(source, source, "k", ["v", "w"]).count() == 0
