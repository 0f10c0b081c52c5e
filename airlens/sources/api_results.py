"""Stored measurement-API responses: ``{meta, results: [...]}`` per response."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.schemas import API_RESPONSE

# Result columns: leaf fields with nested names joined by '_'.
API_RESULT_COLUMNS = [
    "locationId", "location", "parameter", "value", "date_utc", "date_local", "unit",
    "coordinates_latitude", "coordinates_longitude", "country", "city", "isMobile", "isAnalysis",
    "entity", "sensorType", "averagingPeriod_value", "averagingPeriod_unit",
]


def read_api_results(responses: DataFrame) -> DataFrame:
    """One flat row per result, in order, with its 0-based ``result_index``.

    The declared result schema covers every field the API returns, so
    responses with differing fields line up by name and absent fields are
    null.  ``date_utc`` is the ISO text (with its offset) as a UTC timestamp.
    """
    results = responses.select(
        "response_id",
        F.posexplode(F.from_json("body", API_RESPONSE)["results"]).alias("result_index", "r"))
    return results.select(
        "response_id", F.col("result_index").cast("int").alias("result_index"),
        F.col("r.locationId").alias("locationId"),
        F.col("r.location").alias("location"),
        F.col("r.parameter").alias("parameter"),
        F.col("r.value").alias("value"),
        F.col("r.date.utc").try_cast("timestamp").alias("date_utc"),
        F.col("r.date.local").alias("date_local"),
        F.col("r.unit").alias("unit"),
        F.col("r.coordinates.latitude").alias("coordinates_latitude"),
        F.col("r.coordinates.longitude").alias("coordinates_longitude"),
        F.col("r.country").alias("country"),
        F.col("r.city").alias("city"),
        F.col("r.isMobile").alias("isMobile"),
        F.col("r.isAnalysis").alias("isAnalysis"),
        F.col("r.entity").alias("entity"),
        F.col("r.sensorType").alias("sensorType"),
        F.col("r.averagingPeriod.value").alias("averagingPeriod_value"),
        F.col("r.averagingPeriod.unit").alias("averagingPeriod_unit"),
    )


def union_results(*frames: DataFrame) -> DataFrame:
    """Concatenate result sets by column name, keeping repeats; absent columns become null."""
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), frames)
