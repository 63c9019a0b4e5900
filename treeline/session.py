"""Session settings for running the jobs on large inputs.

The library never builds or changes a session; these are settings a user passes
to ``SparkSession.builder.config(...)``.  Shuffle partitions are sized from the
input volume so that each partition stays near ``partition_bytes`` (and so fits
in executor memory without heavy spilling); adaptive execution then coalesces
partitions that turn out small and splits skewed join partitions.
"""

from __future__ import annotations

import math

DEFAULT_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(
    input_bytes: int, total_cores: int, partition_bytes: int = DEFAULT_PARTITION_BYTES
) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` on ``total_cores`` cores."""
    if input_bytes < 0 or total_cores <= 0 or partition_bytes <= 0:
        raise ValueError("input_bytes must be >= 0, total_cores and partition_bytes > 0")
    partitions = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }
