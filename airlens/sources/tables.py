"""Scans of the stored Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.schemas import TABLES
from airlens.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table, keeping the declared columns in declared order.

    Columns are selected by name, so filters and projections placed on the
    result still reach the Parquet scan.  The session is set to UTC, the
    time zone all results are defined in.
    """
    ensure_utc(spark)
    schema = TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer tasks than there are cores.

    A table stored in a few large files scans in a few tasks, and so would
    every map-side step that follows.  With enough input splits nothing moves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded reading stream: 13 reading columns plus the arrival time."""
    return spread_small_scan(read_table(spark, tables_dir, "readings"))
