"""Session settings sized for the data a job reads.

The library never changes a running session; these are settings to start
one with.  Shuffle partitions are sized so that each holds about
``target_partition_bytes``, adaptive execution coalesces small partitions
and splits skewed ones, and streaming state lives in RocksDB, so that the
state of long-running de-duplication does not have to fit in memory.
"""

from __future__ import annotations

import math

MB = 1 << 20
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(input_bytes: int, cores: int,
                         target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Spark settings for jobs that read about ``input_bytes`` on ``cores`` executor cores."""
    shuffle = max(2 * cores, math.ceil(input_bytes / target_partition_bytes), 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 256 * MB)),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
        "spark.sql.session.timeZone": "UTC",
    }


def apply(builder, settings: dict[str, str]):
    """Add settings to a ``SparkSession.Builder`` and return it."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
