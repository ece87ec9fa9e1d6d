"""Spreading costly per-row work over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer tasks than cores.

    Large inputs already arrive in many splits and are returned unchanged (no
    shuffle); a small input stored as one row group would otherwise put all of
    a costly per-row step (text parsing) into a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
