"""Calibration of low-cost community sensors against nearby reference stations.

Community particulate readings are paired, hour by hour, with government
(reference-grade) readings of the same pollutant and unit taken in the same
neighbourhood: the grid cell of the community station or one of its eight
neighbours, cells being ``cell_degrees`` wide.  Per community network and
pollutant an ordinary least-squares line ``reference = intercept + slope *
community`` is fitted by one distributed aggregation over the pairs.  Readings
without a location can't be told apart by station and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.joins import broadcast_if_small
from airlens.functions.measures import city_measures
from airlens.operators.readings import SENTINEL, first_per_message, recent_readings, timestamp_literal
from airlens.schemas import CITY_AGGREGATE_COLUMNS, CITY_KEYS

PARTICULATES = ("pm25", "pm10")
CELL_DEGREES = "0.05"


def _usable(readings: DataFrame, parameters) -> DataFrame:
    value = F.col("parameter_value")
    return readings.where(
        F.col("parameter_name").isin(*parameters) & value.isNotNull() & ~F.isnan(value)
        & (value != F.lit(SENTINEL)) & (value >= 0)
        & F.col("location").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("measurement_time_utc").isNotNull())


def _cells(readings: DataFrame, cell_degrees: str) -> DataFrame:
    size = F.lit(cell_degrees).cast("decimal(10,6)")
    return readings.withColumn("_cell_lat", F.floor(F.col("latitude") / size).cast("bigint")).withColumn(
        "_cell_lon", F.floor(F.col("longitude") / size).cast("bigint")).withColumn(
        "_hour", F.date_trunc("hour", "measurement_time_utc"))


def calibration_pairs(readings: DataFrame, parameters=PARTICULATES, cell_degrees: str = CELL_DEGREES) -> DataFrame:
    """Community station-hours with the mean reference value of their neighbourhood hour.

    Each message counts once.  Reference readings are first summed per
    (cell, hour, pollutant, unit); each community station-hour then looks up
    the nine cells around it, so a pair count never exceeds nine per
    community station-hour.
    """
    rows = _cells(_usable(first_per_message(readings), parameters), cell_degrees)
    community = (rows.where(F.col("source_type") == "Community")
                 .groupBy("source_name", "location", "parameter_name", "parameter_unit", "_hour",
                          "_cell_lat", "_cell_lon")
                 .agg(F.avg("parameter_value").alias("community_value")))
    reference = (rows.where(F.col("source_type") == "Government")
                 .groupBy("parameter_name", "parameter_unit", "_hour", "_cell_lat", "_cell_lon")
                 .agg(F.sum("parameter_value").alias("_ref_sum"), F.count(F.lit(1)).alias("_ref_n")))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spread = (reference.withColumn("_dlat", F.explode(offsets)).withColumn("_dlon", F.explode(offsets))
              .select("parameter_name", "parameter_unit", "_hour",
                      (F.col("_cell_lat") + F.col("_dlat")).alias("_cell_lat"),
                      (F.col("_cell_lon") + F.col("_dlon")).alias("_cell_lon"), "_ref_sum", "_ref_n"))
    joined = community.join(spread, ["parameter_name", "parameter_unit", "_hour", "_cell_lat", "_cell_lon"])
    station_hour = ["source_name", "location", "parameter_name", "parameter_unit", "_hour"]
    return (joined.groupBy(*station_hour, "_cell_lat", "_cell_lon", "community_value")
            .agg((F.sum("_ref_sum") / F.sum("_ref_n")).alias("reference_value"))
            .select(*station_hour, "community_value", "reference_value").withColumnRenamed("_hour", "hour"))


def fit_calibration(pairs: DataFrame) -> DataFrame:
    """Least-squares line per (network, pollutant, unit) over the pairs."""
    x, y = F.col("community_value"), F.col("reference_value")
    return pairs.groupBy("source_name", "parameter_name", "parameter_unit").agg(
        F.count(F.lit(1)).alias("num_pairs"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.when(F.var_pop(y) > 0, F.regr_r2(y, x)).alias("r_squared"),
        F.avg(x).alias("mean_community"),
        F.avg(y).alias("mean_reference"))


def community_sensor_calibration(readings: DataFrame, parameters=PARTICULATES,
                                 cell_degrees: str = CELL_DEGREES) -> DataFrame:
    """Fitted correction of each community network's particulate readings."""
    return fit_calibration(calibration_pairs(readings, parameters, cell_degrees))


def apply_calibration(readings: DataFrame, fits: DataFrame) -> DataFrame:
    """Readings with ``calibrated_value``: the fitted line applied to community readings.

    Readings without a fitted line (reference stations, other pollutants,
    networks without pairs) keep their value.
    """
    line = broadcast_if_small(fits.select("source_name", "parameter_name", "parameter_unit", "slope", "intercept"))
    joined = readings.join(line, ["source_name", "parameter_name", "parameter_unit"], "left")
    calibrated = F.when((F.col("source_type") == "Community") & F.col("slope").isNotNull(),
                        F.col("intercept") + F.col("slope") * F.col("parameter_value")).otherwise(
        F.col("parameter_value"))
    return joined.withColumn("calibrated_value", calibrated).drop("slope", "intercept")


def calibrated_city_means(readings: DataFrame, as_of, lookback: str = "3 hours",
                          fits: DataFrame | None = None) -> DataFrame:
    """The three-hour city snapshot with community particulate readings corrected first.

    Each message counts once; community readings of a network and pollutant
    with a fitted line are replaced by ``intercept + slope * value`` before
    the means are taken.  ``fits`` defaults to lines fitted on ``readings``.
    """
    fits = fits if fits is not None else community_sensor_calibration(readings)
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc", "source_type",
        "source_name", *CITY_KEYS, "latitude", "longitude", "parameter_value"))
    corrected = apply_calibration(rows, fits).withColumn("parameter_value", F.col("calibrated_value"))
    recent = recent_readings(corrected, as_of, lookback)
    return (recent.groupBy(*CITY_KEYS).agg(*city_measures())
            .withColumn("evaluation_time_utc", timestamp_literal(as_of))
            .select(CITY_AGGREGATE_COLUMNS))
