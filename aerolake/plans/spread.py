"""Spreading a narrow input over the cluster.

A table stored as a few large files with one row group each is read by as
many tasks as it has row groups, and every narrow step after the scan
(unnesting, parsing, broadcast lookups) then runs in those few tasks. When a
scan yields fewer partitions than the cluster has cores, it is spread with a
round-robin repartition. A wide input (the normal case at scale: thousands
of files) is left as it is, so no extra shuffle is added there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned to the default parallelism if its scan is narrower."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
