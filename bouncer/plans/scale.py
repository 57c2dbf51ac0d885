"""Session settings for running the jobs on large inputs.

:func:`settings_for` suggests settings for a batch job from the input size and
the cluster's cores, :func:`stream_settings_for` for a stream; apply them with
``spark.conf.set`` before starting. Shuffle partitions are sized by what is
shuffled, near ``target_partition_bytes`` each (adaptive execution then merges
small ones and splits skewed ones), and input splits have the same size.
"""

from __future__ import annotations

import math

MB = 1 << 20


# What a job shuffles of its input where the caller knows no better: jobs that write send each record's
# outputs once, reports send positions and outcomes.
SHUFFLED_SHARE = 0.25


def settings_for(
    input_bytes: int, cores: int, target_partition_bytes: int = 256 * MB, shuffled_bytes: int | None = None
) -> dict[str, str]:
    """Suggested session settings for an input of ``input_bytes`` on ``cores`` cores.

    ``shuffled_bytes`` is the largest shuffle of the job, as an earlier run
    shows it; by default ``SHUFFLED_SHARE`` of the input."""
    if shuffled_bytes is None:
        shuffled_bytes = int(input_bytes * SHUFFLED_SHARE)
    partitions = max(cores * 2, math.ceil(shuffled_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def stream_settings_for(state_bytes: int, cores: int, target_state_bytes: int = 2048 * MB) -> dict[str, str]:
    """Suggested session settings for a stream that will hold ``state_bytes`` of state.

    Every micro-batch opens each state partition, and their number is fixed by
    the first start of a checkpoint, so it follows the state and the cores, not
    the input. State is kept in RocksDB."""
    return {
        "spark.sql.shuffle.partitions": str(max(cores, math.ceil(state_bytes / target_state_bytes))),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
