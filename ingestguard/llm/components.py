"""Connected components of a large graph, by passing the least id along its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestguard.workspace import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b), component being the least id reachable.

    Each step takes the least component among an id's neighbours and then
    that component's own, so long chains shrink fast.  Only a count comes to
    the driver.
    """
    both = stored(edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    found = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("component")))
    while True:
        near = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near"))
        lower = found.join(near, "id").select("id", "component", F.least("component", "near").alias("to"))
        ahead = found.select(F.col("id").alias("to"), F.col("component").alias("next"))
        moved = stored(lower.join(ahead, "to").select(
            "id", F.least("to", "next").alias("component"),
            (F.col("component") != F.least("to", "next")).alias("moved")))
        found = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return found
