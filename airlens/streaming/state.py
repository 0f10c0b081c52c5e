"""Sizing of streaming state.

A stateful query fixes its number of state partitions when it first starts
(from ``spark.sql.shuffle.partitions``) and keeps it in its checkpoint.  The
start functions take an explicit count so a job can size its state to the
cluster without changing the session's setting for other work.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, count: int | None):
    """Use ``count`` shuffle (and state) partitions while a query starts."""
    if not count:
        yield
        return
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(count))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def cluster_parallelism(spark: SparkSession) -> int:
    """The session's default parallelism (total task slots)."""
    return max(1, spark.sparkContext.defaultParallelism)
