"""Exploration jobs over stored measurement-API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.operators import coverage
from airlens.operators.readings import timestamp_literal
from airlens.sources.api_results import read_api_results
from airlens.sources.tables import read_table


def api_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_api_results(read_table(spark, tables_dir, "api_results"))


def read_api_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored API responses flattened to one row per result."""
    return api_results(spark, tables_dir)


def query_measurements_frame(results: DataFrame, country: str = "BE", date_from=None, date_to=None,
                             limit: int = 100000) -> DataFrame:
    """Results of one country in ``[date_from, date_to)``, newest first, capped at ``limit``.

    ``date_from`` defaults to midnight of the country's latest result day and
    ``date_to`` to one day later.  The cap is the request's row limit; the
    ranked window runs over at most ``limit`` rows.
    """
    rows = results.where(F.col("country") == F.lit(country))
    if date_from is None:
        latest = rows.agg(F.date_format(F.date_trunc("day", F.max("date_utc")), "yyyy-MM-dd HH:mm:ss").alias("d")).first()
        date_from = latest["d"] if latest else None
    if date_from is None:
        return rows.where(F.lit(False)).select(F.lit(0).cast("bigint").alias("rank"), *results.columns)
    start = timestamp_literal(date_from)
    end = timestamp_literal(date_to) if date_to is not None else start + F.expr("INTERVAL 1 DAY")
    order = [F.col("date_utc").desc(), F.col("response_id").asc(), F.col("result_index").asc()]
    top = rows.where((F.col("date_utc") >= start) & (F.col("date_utc") < end)).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *results.columns)


def query_measurements(spark: SparkSession, tables_dir: str, country: str = "BE", date_from=None,
                       date_to=None, limit: int = 100000) -> DataFrame:
    """Measurements of one country on its latest day, newest first."""
    return query_measurements_frame(api_results(spark, tables_dir), country, date_from, date_to, limit)


def coverage_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and mean results per station for each sensor type and pollutant."""
    return coverage.coverage_by_sensor(api_results(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the flattened API results."""
    return coverage.table_shape(api_results(spark, tables_dir))


# --------------------------------------------------------------------------- SQL statements of results

READ_API_RESULTS_SQL = """
WITH lists AS (
    SELECT response_id, CAST(json_extract(body, '$.results') AS JSON[]) AS rs FROM api_results),
results AS (
    SELECT response_id, unnest(rs) AS j, generate_subscripts(rs, 1) - 1 AS result_index FROM lists)
SELECT response_id, CAST(result_index AS INTEGER) AS result_index,
       TRY_CAST(j->>'$.locationId' AS BIGINT) AS locationId, j->>'$.location' AS location,
       j->>'$.parameter' AS parameter, TRY_CAST(j->>'$.value' AS DOUBLE) AS value,
       TRY_CAST(j->>'$.date.utc' AS TIMESTAMPTZ) AS date_utc, j->>'$.date.local' AS date_local,
       j->>'$.unit' AS unit,
       TRY_CAST(j->>'$.coordinates.latitude' AS DOUBLE) AS coordinates_latitude,
       TRY_CAST(j->>'$.coordinates.longitude' AS DOUBLE) AS coordinates_longitude,
       j->>'$.country' AS country, j->>'$.city' AS city,
       TRY_CAST(j->>'$.isMobile' AS BOOLEAN) AS isMobile, TRY_CAST(j->>'$.isAnalysis' AS BOOLEAN) AS isAnalysis,
       j->>'$.entity' AS entity, j->>'$.sensorType' AS sensorType,
       TRY_CAST(j->>'$.averagingPeriod.value' AS DOUBLE) AS averagingPeriod_value,
       j->>'$.averagingPeriod.unit' AS averagingPeriod_unit
FROM results
"""

TABLE_SHAPE_SQL = f"""
SELECT count(*) AS num_rows, CAST(19 AS INTEGER) AS num_columns FROM ({READ_API_RESULTS_SQL})
"""

COVERAGE_BY_SENSOR_SQL = f"""
WITH per_station AS (
    SELECT location, parameter, sensorType, count(*) AS n FROM ({READ_API_RESULTS_SQL})
    GROUP BY location, parameter, sensorType)
SELECT sensorType, parameter, count(*) AS number_of_stations,
       sum(n)::DOUBLE / count(*) AS average_number_of_measurements
FROM per_station GROUP BY sensorType, parameter
"""

QUERY_MEASUREMENTS_SQL = f"""
WITH results AS ({READ_API_RESULTS_SQL}),
     be AS (SELECT * FROM results WHERE country = 'BE'),
     day AS (SELECT date_trunc('day', max(date_utc)) AS d FROM be)
SELECT CAST(row_number() OVER (ORDER BY date_utc DESC, response_id, result_index) AS BIGINT) AS rank, be.*
FROM be, day
WHERE date_utc >= day.d AND date_utc < day.d + INTERVAL 1 DAY
ORDER BY date_utc DESC, response_id, result_index
LIMIT 100000
"""
