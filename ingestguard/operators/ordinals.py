"""Number rows 1, 2, 3 ... in a global order without one big task.

A window with no partition key would move every row into one task.  Here
the rows are range-partitioned on the order, sorted inside each range, and
numbered by their position in the range plus the sizes of all earlier
ranges.  Only the per-range sizes (one row per range) are combined in one
place.  The ranged rows are checkpointed first, so the sizes and the
numbers come from the same materialised ranges even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ID, _PART, _FIRST, _BEFORE, _SIZE = "_ord_id", "_ord_part", "_ord_first", "_ord_before", "_ord_size"


def default_parallelism(df: DataFrame) -> int:
    """The larger of the shuffle partition count and the cluster's total cores."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism, 1)


def with_ordinal(df: DataFrame, order_by: Sequence[str], name: str = "ordinal",
                 group_by: Sequence[str] = (), first: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = first, first + 1, ... in ascending ``order_by`` within each group.

    The order should be total (unique keys) for a repeatable numbering; rows
    that tie are numbered in an arbitrary but consistent order.
    """
    n = partitions or default_parallelism(df)
    keys = [*group_by, *order_by]
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_ID, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright(F.col(_ID), 33))
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PART, *group_by).agg(F.count(F.lit(1)).alias(_SIZE),
                                                 F.min(_ID).alias(_FIRST))
    earlier = Window.partitionBy(*group_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(_PART, *group_by, _FIRST,
                          F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)).alias(_BEFORE))
    if not group_by:
        # One row per range: a size bounded by the partition count.
        starts = F.broadcast(starts)
    cond = [tagged[_PART] == starts[_PART]] + [tagged[g].eqNullSafe(starts[g]) for g in group_by]
    numbered = tagged.join(starts, cond).select(
        tagged["*"],
        (F.col(_ID) - F.col(_FIRST) + F.col(_BEFORE) + F.lit(first)).alias(name))
    return numbered.drop(_ID, _PART)


def with_row_ordinal(df: DataFrame, name: str = "ordinal", first: int = 0) -> DataFrame:
    """Number rows first, first + 1, ... in the order in which they are stored.

    The rows are checkpointed, which fixes their order, and numbered by
    position within their partition plus the sizes of earlier partitions.
    No shuffle or sort is needed; only one size per partition is combined.
    """
    tagged = df.withColumn(_ID, F.monotonically_increasing_id()) \
        .withColumn(_PART, F.shiftright(F.col(_ID), 33)).checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE), F.min(_ID).alias(_FIRST))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size bounded by the partition count.
    starts = F.broadcast(sizes.select(_PART, _FIRST,
                                      F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)).alias(_BEFORE)))
    numbered = tagged.join(starts, _PART).select(
        tagged["*"], (F.col(_ID) - F.col(_FIRST) + F.col(_BEFORE) + F.lit(first)).alias(name))
    return numbered.drop(_ID, _PART)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread few, heavy rows (such as API bodies) over the session's tasks by a unique key."""
    return df.repartition(default_parallelism(df), key)
