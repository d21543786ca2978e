"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(values: DataFrame, key: str, value: str, step: int) -> DataFrame:
    """``key, median`` of a whole-number column; an even count gives the mean of the middle two.

    Values are first counted in buckets ``step`` wide.  Only the bucket or two
    that hold the middle of a group are then sorted, as distinct values with
    their counts, so no task gets all rows of a large group.  Rows with a null
    key or value are left out.
    """
    counts = (values.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.floor(F.col("_v") / F.lit(step))))
    in_key = Window.partitionBy(key)
    buckets = (counts.groupBy(key, "_bucket").agg(F.sum("_n").alias("_size"))
               .withColumn("_before", F.sum("_size").over(in_key.orderBy("_bucket")) - F.col("_size"))
               .withColumn("_all", F.sum("_size").over(in_key)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = buckets.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_v")
    placed = (counts.join(middle, [key, "_bucket"])
              .withColumn("_last", F.col("_before") + F.sum("_n").over(in_bucket)))
    holds = lambda place: F.when((F.col("_last") - F.col("_n") < place) & (place <= F.col("_last")), F.col("_v"))
    return placed.groupBy(key).agg(((F.max(holds(low)) + F.max(holds(high))) / 2).alias("median"))
