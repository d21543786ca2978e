"""Session settings scale with the input."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ingestguard.session import MB, apply, recommended_settings


def test_partitions_follow_the_input():
    small = recommended_settings(10 * MB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = recommended_settings(100 * (1 << 40), cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 * MB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_settings_reach_the_builder():
    builder = apply(SparkSession.Builder(), {"spark.sql.shuffle.partitions": "7"})
    assert builder._options["spark.sql.shuffle.partitions"] == "7"
