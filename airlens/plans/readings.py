"""Jobs over the recorded reading stream (the ``readings`` table).

Each job takes a session and the folder holding the tables, and returns a
DataFrame.  The SQL constants beside them state the same results in plain SQL
over views named after the tables; the test suite runs them with DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import calibration, coverage, readings as ops
from airlens.schemas import CITY_AGGREGATE, READING_STREAM
from airlens.session import work_folder
from airlens.sinks import tables as sinks
from airlens.sources.tables import read_readings

# Each message once: the copy with the earliest send time, then arrival.
FIRST_PER_MESSAGE_SQL = """
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY message_id
                               ORDER BY message_send_time_utc, arrival_time_utc) = 1
"""



def exact_mean_sql(column: str, target: str) -> str:
    """Mean of a 6-decimal column rounded half away from zero, in exact integer arithmetic."""
    micros = f"CAST(sum({column}) * 1000000 AS HUGEINT)"
    n = f"count({column})"
    rounded = f"sign({micros}) * ((2 * abs({micros}) + {n}) // (2 * {n}))"
    return (f"CAST(CAST(CASE WHEN {n} > 0 THEN {rounded} END AS DECIMAL(18,0)) * 0.000001 AS {target})")


CITY_MEASURES_SQL = f"""
    {exact_mean_sql("latitude", "DECIMAL(8,6)")} AS latitude,
    {exact_mean_sql("longitude", "DECIMAL(9,6)")} AS longitude,
    avg(CASE WHEN isnan(parameter_value) THEN NULL ELSE parameter_value END) AS parameter_value
"""


def default_as_of(frame: DataFrame) -> str | None:
    """The greatest measurement time, used when a job is given no ``as_of``."""
    return ops.latest_time_text(frame, "measurement_time_utc")


def current_air_quality(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Three-hour city snapshot at ``as_of`` (default: the latest measurement)."""
    readings = read_readings(spark, tables_dir)
    as_of = as_of or default_as_of(readings)
    return ops.current_air_quality(readings, as_of)


CURRENT_AIR_QUALITY_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL}),
     t AS (SELECT max(measurement_time_utc) AS as_of FROM readings)
SELECT parameter_name, city, {CITY_MEASURES_SQL}, parameter_unit,
       CAST(count(*) AS INTEGER) AS num_measurements, any_value(t.as_of) AS evaluation_time_utc
FROM kept, t
WHERE measurement_time_utc > t.as_of - INTERVAL 3 HOURS
GROUP BY parameter_name, city, parameter_unit
"""


def recent_readings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Readings measured within three hours before ``as_of``, no upper bound."""
    readings = read_readings(spark, tables_dir)
    as_of = as_of or default_as_of(readings)
    return ops.recent_readings(readings, as_of)


RECENT_READINGS_SQL = """
SELECT * FROM readings
WHERE measurement_time_utc > (SELECT max(measurement_time_utc) FROM readings) - INTERVAL 3 HOURS
"""


def drop_stale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings under three hours old when they arrive."""
    return ops.drop_stale(read_readings(spark, tables_dir))


DROP_STALE_SQL = """
SELECT * FROM readings WHERE measurement_time_utc > arrival_time_utc - INTERVAL 3 HOURS
"""


def hourly_city_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly city means by measurement hour over the whole table."""
    return ops.hourly_city_means(read_readings(spark, tables_dir))


HOURLY_CITY_MEANS_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL})
SELECT date_trunc('hour', measurement_time_utc) AS window_start,
       date_trunc('hour', measurement_time_utc) + INTERVAL 1 HOUR AS window_end,
       parameter_name, city, {CITY_MEASURES_SQL}, parameter_unit,
       CAST(count(*) AS INTEGER) AS num_measurements
FROM kept WHERE measurement_time_utc IS NOT NULL
GROUP BY 1, 2, parameter_name, city, parameter_unit
"""


def sliding_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-hour sliding city means every five minutes of arrival time."""
    return ops.sliding_air_quality(read_readings(spark, tables_dir))


SLIDING_AIR_QUALITY_SQL = f"""
WITH fresh AS (
    SELECT * FROM readings WHERE measurement_time_utc > arrival_time_utc - INTERVAL 3 HOURS),
spread AS (
    SELECT f.*, time_bucket(INTERVAL 5 MINUTE, arrival_time_utc) + i * INTERVAL 5 MINUTE AS evaluation_time_utc
    FROM fresh f, range(1, 37) r(i))
SELECT parameter_name, city, {CITY_MEASURES_SQL}, parameter_unit,
       CAST(count(*) AS INTEGER) AS num_measurements, evaluation_time_utc
FROM spread GROUP BY parameter_name, city, parameter_unit, evaluation_time_utc
"""


def backfill_city_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot the five-minute refresh would have produced over the table."""
    return ops.backfill_city_snapshots(read_readings(spark, tables_dir))


BACKFILL_CITY_SNAPSHOTS_SQL = f"""
WITH bounds AS (
    SELECT to_timestamp(ceil(epoch(min(message_send_time_utc)) / 300) * 300) AS lo,
           to_timestamp(ceil(epoch(max(message_send_time_utc)) / 300) * 300) AS hi FROM readings),
times AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS t FROM bounds),
sent AS (
    SELECT t.t, r.* FROM times t JOIN readings r
      ON r.message_send_time_utc <= t.t AND r.measurement_time_utc > t.t - INTERVAL 3 HOURS),
kept AS (
    SELECT * FROM sent QUALIFY row_number() OVER (
        PARTITION BY t, message_id ORDER BY message_send_time_utc, arrival_time_utc) = 1)
SELECT parameter_name, city, {CITY_MEASURES_SQL}, parameter_unit,
       CAST(count(*) AS INTEGER) AS num_measurements, t AS evaluation_time_utc
FROM kept GROUP BY t, parameter_name, city, parameter_unit
"""


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per (parameter, city, unit)."""
    return ops.approx_value_quantiles(read_readings(spark, tables_dir))


def failed_sample_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed or missing readings per station."""
    return ops.failed_sample_share(read_readings(spark, tables_dir))


FAILED_SAMPLE_SHARE_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL})
SELECT location, count(*) AS num_readings,
       count(*) FILTER (WHERE parameter_value = -99.99) AS num_sentinel,
       count(*) FILTER (WHERE parameter_value IS NULL OR isnan(parameter_value)) AS num_missing,
       (count(*) FILTER (WHERE parameter_value = -99.99)
        + count(*) FILTER (WHERE parameter_value IS NULL OR isnan(parameter_value)))::DOUBLE / count(*)
           AS failed_share
FROM kept GROUP BY location
"""


def stale_share_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and future-dated deliveries per source network."""
    return ops.stale_share_by_network(read_readings(spark, tables_dir))


STALE_SHARE_BY_NETWORK_SQL = """
SELECT source_name, count(*) AS num_rows,
       count(*) FILTER (WHERE measurement_time_utc <= arrival_time_utc - INTERVAL 3 HOURS) AS num_stale,
       count(*) FILTER (WHERE measurement_time_utc > message_send_time_utc) AS num_future,
       (count(*) FILTER (WHERE measurement_time_utc <= arrival_time_utc - INTERVAL 3 HOURS))::DOUBLE / count(*)
           AS stale_share
FROM readings GROUP BY source_name
"""


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries and repeats per arrival day."""
    return ops.redelivery_report(read_readings(spark, tables_dir))


REDELIVERY_REPORT_SQL = """
WITH ranked AS (
    SELECT CAST(arrival_time_utc AS DATE) AS arrival_date,
           row_number() OVER (PARTITION BY message_id ORDER BY arrival_time_utc) AS n
    FROM readings)
SELECT arrival_date, count(*) AS num_rows, count(*) FILTER (WHERE n = 1) AS num_messages,
       count(*) FILTER (WHERE n > 1) AS num_repeats
FROM ranked GROUP BY arrival_date
"""


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last measurement, readings and pollutants per station."""
    return ops.station_activity(read_readings(spark, tables_dir))


STATION_ACTIVITY_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL})
SELECT location, min(measurement_time_utc) AS first_measurement_utc,
       max(measurement_time_utc) AS last_measurement_utc, count(*) AS num_readings,
       count(DISTINCT parameter_name) AS num_parameters
FROM kept GROUP BY location
"""


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row numbers for the stored readings in arrival order, each message once."""
    kept = ops.first_per_message(read_readings(spark, tables_dir).select(
        "message_id", "message_send_time_utc", "arrival_time_utc"))
    return ops.assign_row_ids(kept.select("message_id", "arrival_time_utc"))


ASSIGN_ROW_IDS_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL})
SELECT message_id, arrival_time_utc,
       row_number() OVER (ORDER BY arrival_time_utc, message_id) AS row
FROM kept
"""

DEFAULT_NEW_MESSAGES_CUTOFF = "2025-03-15 00:00:00"


def new_messages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_NEW_MESSAGES_CUTOFF) -> DataFrame:
    """Messages arriving from ``cutoff`` on that the table did not hold before it."""
    readings = read_readings(spark, tables_dir)
    at = ops.timestamp_literal(cutoff)
    existing = readings.where(readings.arrival_time_utc < at)
    incoming = readings.where(~(readings.arrival_time_utc < at))
    return ops.new_messages(incoming, existing)


NEW_MESSAGES_SQL = f"""
WITH incoming AS (SELECT * FROM readings WHERE arrival_time_utc >= TIMESTAMPTZ '{DEFAULT_NEW_MESSAGES_CUTOFF}+00'),
     existing AS (SELECT message_id FROM readings WHERE arrival_time_utc < TIMESTAMPTZ '{DEFAULT_NEW_MESSAGES_CUTOFF}+00')
SELECT * FROM incoming
WHERE message_id NOT IN (SELECT message_id FROM existing)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY message_send_time_utc, arrival_time_utc) = 1
"""


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first six readings by arrival."""
    return ops.preview(read_readings(spark, tables_dir))


PREVIEW_SQL = """
SELECT * FROM readings ORDER BY arrival_time_utc, message_id LIMIT 6
"""


def first_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first reading of each station by arrival."""
    return ops.first_per_location(read_readings(spark, tables_dir))


FIRST_PER_LOCATION_SQL = """
SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY location ORDER BY arrival_time_utc, message_id) = 1
"""


def count_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations in the reading table."""
    return coverage.count_locations(read_readings(spark, tables_dir))


COUNT_LOCATIONS_SQL = """
SELECT count(*) AS num_locations FROM (SELECT DISTINCT location FROM readings)
"""


def approx_count_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations in the reading table."""
    return coverage.approx_count_locations(read_readings(spark, tables_dir))


def approx_daily_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stations per measurement day and source type."""
    return coverage.approx_daily_distinct_stations(read_readings(spark, tables_dir))


def coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and mean readings per station for each source type."""
    return coverage.coverage_by_source(read_readings(spark, tables_dir))


COVERAGE_BY_SOURCE_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL}),
     per_station AS (SELECT location, source_type, count(*) AS n FROM kept GROUP BY location, source_type)
SELECT source_type, count(*) AS number_of_stations,
       sum(n)::DOUBLE / count(*) AS average_number_of_measurements
FROM per_station GROUP BY source_type
"""


# --------------------------------------------------------------------------- sinks

def refresh_snapshot(readings: DataFrame, as_of, target: str) -> DataFrame:
    """One periodic refresh: compute the city snapshot at ``as_of`` and replace the stored one.

    Called every five minutes with an explicit ``as_of``.  The new snapshot
    is published as a new committed version, so readers see the old or the
    new snapshot and an empty result publishes an empty snapshot.
    """
    snapshot = ops.current_air_quality(readings, as_of)
    sinks.replace_snapshot(snapshot, target)
    return sinks.read_snapshot(readings.sparkSession, target, CITY_AGGREGATE)


def refresh_city_snapshot(spark: SparkSession, tables_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Refresh the stored city snapshot at ``as_of`` (default: the latest measurement)."""
    readings = read_readings(spark, tables_dir)
    as_of = as_of or default_as_of(readings)
    target = f"{work_folder(spark, 'city-snapshot', folder)}/city_snapshot"
    return refresh_snapshot(readings, as_of, target)


REFRESH_CITY_SNAPSHOT_SQL = CURRENT_AIR_QUALITY_SQL


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as a keyed JSON record (key ``parameter|city``)."""
    return sinks.reading_records(read_readings(spark, tables_dir))


def export_readings_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the readings to CSV with a header and read them back with the declared schema."""
    path = f"{work_folder(spark, 'readings-csv', folder)}/readings_csv"
    sinks.export_csv(read_readings(spark, tables_dir), path)
    return sinks.read_csv(spark, path, READING_STREAM)


EXPORT_READINGS_CSV_SQL = "SELECT * FROM readings"


def community_sensor_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares correction of community particulate readings against nearby reference stations."""
    return calibration.community_sensor_calibration(read_readings(spark, tables_dir))

# The newest sliding window of every (parameter, city, unit).
LATEST_SLIDING_AIR_QUALITY_SQL = f"""
SELECT * FROM ({SLIDING_AIR_QUALITY_SQL})
QUALIFY row_number() OVER (PARTITION BY parameter_name, city, parameter_unit
                           ORDER BY evaluation_time_utc DESC) = 1
"""


def calibrated_city_means(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Three-hour city snapshot with community particulate readings corrected by the fitted lines."""
    readings = read_readings(spark, tables_dir)
    as_of = as_of or default_as_of(readings)
    return calibration.calibrated_city_means(readings, as_of)


def station_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of five-minute slots with a valid reading, per station and day."""
    return ops.station_uptime(read_readings(spark, tables_dir))


STATION_UPTIME_SQL = f"""
WITH kept AS ({FIRST_PER_MESSAGE_SQL})
SELECT location, CAST(measurement_time_utc AS DATE) AS measurement_date, count(*) AS num_readings,
       count(DISTINCT floor(epoch_us(measurement_time_utc) / 300000000)) AS active_slots,
       count(DISTINCT floor(epoch_us(measurement_time_utc) / 300000000)) / 288.0 AS uptime_share
FROM kept
WHERE parameter_value IS NOT NULL AND NOT isnan(parameter_value) AND parameter_value <> -99.99
  AND measurement_time_utc IS NOT NULL
GROUP BY location, CAST(measurement_time_utc AS DATE)
"""
