"""Network coverage: station counts and readings per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.readings import first_per_message


def count_locations(readings: DataFrame) -> DataFrame:
    """Exact number of distinct ``location`` values; a null location counts as one."""
    return readings.agg(
        (F.count_distinct("location")
         + F.coalesce(F.max(F.when(F.col("location").isNull(), 1).otherwise(0)), F.lit(0))
         ).cast("bigint").alias("num_locations"))


def approx_count_locations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``count_locations``; a null location counts as one."""
    return readings.agg(
        (F.approx_count_distinct("location", rsd)
         + F.coalesce(F.max(F.when(F.col("location").isNull(), 1).otherwise(0)), F.lit(0)))
        .cast("bigint").alias("num_locations"))


def approx_daily_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null stations per (measurement day, source type)."""
    return (readings.groupBy(F.to_date("measurement_time_utc").alias("measurement_date"), "source_type")
            .agg(F.approx_count_distinct("location", rsd).cast("bigint").alias("num_locations")))


def station_coverage(rows: DataFrame, station_keys: list[str], group_keys: list[str]) -> DataFrame:
    """Two-level coverage: rows per station, then stations and mean rows per group.

    ``station_keys`` identify a station within a group and include the
    ``group_keys``.  The first level combines map-side; the second sees one
    row per station.
    """
    per_station = rows.groupBy(*station_keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_station.groupBy(*group_keys)
            .agg(F.count(F.lit(1)).alias("number_of_stations"), F.sum("_rows").alias("_total"))
            .select(*group_keys, "number_of_stations",
                    (F.col("_total") / F.col("number_of_stations")).cast("double")
                    .alias("average_number_of_measurements")))


def coverage_by_source(readings: DataFrame) -> DataFrame:
    """Stations and mean readings per station for each source type, each message once."""
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "location", "source_type"))
    return station_coverage(rows, ["location", "source_type"], ["source_type"])


def coverage_by_sensor(results: DataFrame) -> DataFrame:
    """Stations and mean results per station for each (sensor type, pollutant)."""
    return station_coverage(results, ["location", "parameter", "sensorType"], ["sensorType", "parameter"])


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a frame."""
    return df.agg(F.count(F.lit(1)).alias("num_rows")).withColumn(
        "num_columns", F.lit(len(df.columns)).cast("int"))
