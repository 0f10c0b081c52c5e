"""Jobs that set one source of air-quality data against another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import comparisons as ops
from airlens.plans import api, series
from airlens.plans.readings import BACKFILL_CITY_SNAPSHOTS_SQL, FIRST_PER_MESSAGE_SQL, SLIDING_AIR_QUALITY_SQL
from airlens.sources.tables import read_readings


def feed_api_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the notification feed and the measurement API deliver per day, country, pollutant and kind of source."""
    return ops.feed_api_coverage(read_readings(spark, tables_dir), api.api_results(spark, tables_dir))


def exceedance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a city's mean of a pollutant lies above the lowest reference band."""
    return ops.exceedance_hours(read_readings(spark, tables_dir), series.metadata(spark, tables_dir))


def snapshot_stream_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the periodic snapshots and the sliding windows report the same air quality for the same times."""
    return ops.snapshot_stream_agreement(read_readings(spark, tables_dir))


def snapshot_hindsight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete and how right each city's live snapshots were, judged by readings that came in later."""
    return ops.snapshot_hindsight(read_readings(spark, tables_dir))


def network_bias_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly calibration lines of each community network, to see its sensors drift."""
    return ops.network_bias_trend(read_readings(spark, tables_dir))


# --------------------------------------------------------------------------- SQL statements of results

FEED_API_COVERAGE_SQL = f"""
WITH feed AS (
    SELECT CAST(measurement_time_utc AS DATE) AS measurement_date, country_code, parameter_name, source_type,
           count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS stations, count(*) AS n
    FROM ({FIRST_PER_MESSAGE_SQL}) GROUP BY ALL),
results AS (SELECT DISTINCT * EXCLUDE (response_id, result_index) FROM ({api.READ_API_RESULTS_SQL})),
api AS (
    SELECT CAST(date_utc AS DATE) AS measurement_date, country AS country_code, parameter AS parameter_name,
           CASE sensorType WHEN 'reference grade' THEN 'Government' WHEN 'low-cost sensor' THEN 'Community' END AS source_type,
           count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS stations, count(*) AS n
    FROM results GROUP BY ALL)
SELECT coalesce(f.measurement_date, a.measurement_date) AS measurement_date,
       coalesce(f.country_code, a.country_code) AS country_code,
       coalesce(f.parameter_name, a.parameter_name) AS parameter_name, coalesce(f.source_type, a.source_type) AS source_type,
       coalesce(f.stations, 0) AS feed_stations, coalesce(f.n, 0) AS feed_measurements,
       coalesce(a.stations, 0) AS api_stations, coalesce(a.n, 0) AS api_measurements
FROM feed f FULL JOIN api a
  ON f.measurement_date IS NOT DISTINCT FROM a.measurement_date AND f.country_code IS NOT DISTINCT FROM a.country_code
 AND f.parameter_name IS NOT DISTINCT FROM a.parameter_name AND f.source_type IS NOT DISTINCT FROM a.source_type
"""

_PHENOMENA_SQL = ", ".join(f"('{label}', '{name}')" for name, labels in ops.PHENOMENA.items() for label in labels)

EXCEEDANCE_HOURS_SQL = f"""
WITH names(label, parameter_name) AS (VALUES {_PHENOMENA_SQL}),
limits AS (
    SELECT n.parameter_name, reference_value_upper
    FROM ({series.BUILD_SERIES_METADATA_SQL}) m JOIN names n ON m.parameter_name = n.label
    WHERE reference_value_lower IS NOT NULL AND reference_value_upper IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n.parameter_name ORDER BY reference_value_lower, reference_value_upper) = 1),
hours AS (
    SELECT date_trunc('hour', measurement_time_utc) AS window_start, city, parameter_name,
           avg(parameter_value) AS parameter_value, CAST(count(*) AS INTEGER) AS num_measurements
    FROM ({FIRST_PER_MESSAGE_SQL})
    WHERE parameter_unit IN ('µg/m³', 'ug/m3') AND parameter_value IS NOT NULL AND NOT isnan(parameter_value)
      AND parameter_value <> -99.99
    GROUP BY ALL)
SELECT hours.*, reference_value_upper FROM hours JOIN limits USING (parameter_name)
WHERE round(parameter_value, 6) > reference_value_upper
"""

_REFRESH_TIMES_SQL = """
    SELECT unnest(generate_series(
        to_timestamp(ceil(epoch(min(message_send_time_utc)) / 300) * 300),
        to_timestamp(ceil(epoch(max(message_send_time_utc)) / 300) * 300), INTERVAL 5 MINUTE)) AS t FROM readings
"""

SNAPSHOT_STREAM_AGREEMENT_SQL = f"""
WITH batch AS ({BACKFILL_CITY_SNAPSHOTS_SQL}),
stream AS (SELECT * FROM ({SLIDING_AIR_QUALITY_SQL}) WHERE evaluation_time_utc IN ({_REFRESH_TIMES_SQL}))
SELECT coalesce(b.parameter_name, s.parameter_name) AS parameter_name, coalesce(b.city, s.city) AS city,
       coalesce(b.parameter_unit, s.parameter_unit) AS parameter_unit,
       count(b.num_measurements + s.num_measurements) AS num_both,
       count(*) FILTER (s.num_measurements IS NULL) AS num_batch_only,
       count(*) FILTER (b.num_measurements IS NULL) AS num_stream_only,
       round(avg(abs(b.parameter_value - s.parameter_value)), 6) AS mean_absolute_difference
FROM batch b FULL JOIN stream s
  ON b.evaluation_time_utc = s.evaluation_time_utc AND b.parameter_name IS NOT DISTINCT FROM s.parameter_name
 AND b.city IS NOT DISTINCT FROM s.city AND b.parameter_unit IS NOT DISTINCT FROM s.parameter_unit
GROUP BY ALL
"""

SNAPSHOT_HINDSIGHT_SQL = f"""
WITH counted AS (
    SELECT * REPLACE (CASE WHEN isnan(parameter_value) THEN NULL ELSE parameter_value END AS parameter_value)
    FROM ({FIRST_PER_MESSAGE_SQL})),
times AS ({_REFRESH_TIMES_SQL}),
snapshots AS (
    SELECT t, parameter_name, city, parameter_unit, count(*) AS n, avg(parameter_value) AS full_mean,
           count(*) FILTER (message_send_time_utc <= t) AS live_n,
           avg(parameter_value) FILTER (message_send_time_utc <= t) AS live_mean
    FROM times JOIN counted ON measurement_time_utc > t - INTERVAL 3 HOURS AND measurement_time_utc <= t GROUP BY ALL)
SELECT parameter_name, city, parameter_unit, count(*) AS num_snapshots, count(*) FILTER (live_n = 0) AS num_missed,
       avg(live_n / n) AS mean_completeness, round(avg(abs(live_mean - full_mean)), 6) AS mean_absolute_difference
FROM snapshots GROUP BY ALL
"""

NETWORK_BIAS_TREND_SQL = f"""
WITH usable AS (
    SELECT *, date_trunc('hour', measurement_time_utc) AS hour,
           CAST(floor(latitude * 20) AS BIGINT) AS lat, CAST(floor(longitude * 20) AS BIGINT) AS lon
    FROM ({FIRST_PER_MESSAGE_SQL})
    WHERE parameter_name IN ('pm25', 'pm10') AND parameter_unit IN ('µg/m³', 'ug/m3') AND location IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(parameter_value) AND parameter_value <> -99.99),
community AS (
    SELECT source_name, parameter_name, hour, location, lat, lon, avg(parameter_value) AS x
    FROM usable WHERE source_type = 'Community' AND source_name IS NOT NULL GROUP BY ALL),
government AS (
    SELECT parameter_name, hour, location, lat, lon, avg(parameter_value) AS mean
    FROM usable WHERE source_type = 'Government' GROUP BY ALL),
pairs AS (
    SELECT c.source_name, c.parameter_name, c.hour, c.location, c.lat, c.lon, x, avg(mean) AS y
    FROM community c JOIN government g ON c.parameter_name = g.parameter_name AND c.hour = g.hour
     AND abs(c.lat - g.lat) <= 1 AND abs(c.lon - g.lon) <= 1 GROUP BY ALL)
SELECT source_name, parameter_name, CAST(date_trunc('week', hour) AS DATE) AS week_start,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS num_pairs
FROM pairs GROUP BY ALL HAVING min(x) < max(x)
"""
