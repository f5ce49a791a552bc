"""Partition counts for data that iterative fits read many times."""

from __future__ import annotations

from pyspark.sql import DataFrame


def partitions_for(rows: int, rows_per_partition: int) -> int:
    """One partition per ``rows_per_partition`` rows, and at least one."""
    return max(1, -(-rows // rows_per_partition))


def resized(df: DataFrame, target: int) -> DataFrame:
    """``df`` in ``target`` partitions: merged without a shuffle when it has more,
    spread round-robin when it has fewer.

    An iterative fit (k-means, L-BFGS) runs one task per partition on every
    iteration, so a small cached input split into many partitions pays for many
    near-empty tasks each time; a large one keeps partitions of bounded size.
    """
    current = df.rdd.getNumPartitions()
    if current > target:
        return df.coalesce(target)
    if current < target:
        return df.repartition(target)
    return df
