"""Map lookups over the current sensor status: phenomena, markers and clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import stations as ops
from airlens.plans.series import CURRENT_SERIES_STATUS_SQL, current_status_frame
from airlens.sources.tables import read_readings, read_table


def select_phenomenon(spark: SparkSession, tables_dir: str, label: str = "PM10") -> DataFrame:
    """Current status rows of one phenomenon chosen by display label."""
    return ops.select_phenomenon(current_status_frame(spark, tables_dir), label)


def station_markers(spark: SparkSession, tables_dir: str, label: str = "PM10") -> DataFrame:
    """Map markers of the current status rows of one phenomenon."""
    return ops.station_markers(select_phenomenon(spark, tables_dir, label))


def location_detail(spark: SparkSession, tables_dir: str, location_name: str | None = None) -> DataFrame:
    """Every phenomenon of one station in the current status."""
    status = current_status_frame(spark, tables_dir)
    name = location_name or ops.first_location_name(status)
    if name is None:
        return ops.location_detail(status, "").where(F.lit(False))
    return ops.location_detail(status, name)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_points(read_table(spark, tables_dir, "probes"))


def match_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicked points paired with the current-status stations inside their box."""
    return ops.match_points(_points(spark, tables_dir), current_status_frame(spark, tables_dir))


def resolve_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station each click resolves to, among stations showing its phenomenon."""
    return ops.resolve_locations(_points(spark, tables_dir), current_status_frame(spark, tables_dir))


def resolve_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every resolved click, all phenomena of its station with mean, count and colour."""
    status = current_status_frame(spark, tables_dir)
    resolved = ops.resolve_locations(_points(spark, tables_dir), status).where(F.col("location_name").isNotNull())
    detail = status.select("location_name", "parameter_name", "parameter_value", "num_measurements",
                           F.col("reference_color").alias("reference"))
    return resolved.join(detail, "location_name").select(
        "probe_id", "location_name", "parameter_name", "parameter_value", "num_measurements", "reference")


def colocated_station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading stations grouped transitively by the click tolerance."""
    readings = read_readings(spark, tables_dir)
    stations = (readings.select("location", "latitude", "longitude")
                .where(F.col("location").isNotNull() & F.col("latitude").isNotNull()
                       & F.col("longitude").isNotNull())
                .distinct())
    return ops.colocated_groups(stations)


# --------------------------------------------------------------------------- SQL statements of results

SELECT_PHENOMENON_SQL = f"""
SELECT * FROM ({CURRENT_SERIES_STATUS_SQL}) WHERE parameter_name = 'Particulate Matter < 10 µm'
"""

LOCATION_DETAIL_SQL = f"""
WITH status AS ({CURRENT_SERIES_STATUS_SQL}),
     chosen AS (SELECT location_name FROM status WHERE series_id IS NOT NULL ORDER BY series_id LIMIT 1)
SELECT parameter_name, parameter_value, num_measurements, reference_color AS reference
FROM status WHERE location_name = (SELECT location_name FROM chosen)
"""

_PROBE_POINTS_SQL = """
SELECT probe_id, phenomenon_label,
       TRY_CAST(CASE WHEN json_exists(click, '$.lat') THEN json_extract_string(click, '$.lat')
                     ELSE json_extract_string(click, '$.latitude') END AS DECIMAL(38,18)) AS point_latitude,
       TRY_CAST(CASE WHEN json_exists(click, '$.lat') THEN json_extract_string(click, '$.lng')
                     ELSE json_extract_string(click, '$.longitude') END AS DECIMAL(38,18)) AS point_longitude
FROM probes WHERE click IS NOT NULL AND json_valid(click)
"""

_LABELS_SQL = "VALUES " + ", ".join(
    "('{}', '{}')".format(label, name) for label, name in ops.PHENOMENON_LABELS.items())

_INSIDE_SQL = "abs(p.point_latitude - s.latitude) <= 0.0001 AND abs(p.point_longitude - s.longitude) <= 0.0001"

MATCH_POINTS_SQL = f"""
WITH stations AS (SELECT DISTINCT location_name, latitude, longitude FROM ({CURRENT_SERIES_STATUS_SQL})
                  WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT p.probe_id, s.location_name, s.latitude, s.longitude
FROM ({_PROBE_POINTS_SQL}) p JOIN stations s ON {_INSIDE_SQL}
"""

RESOLVE_LOCATIONS_SQL = f"""
WITH labels(label, stored) AS ({_LABELS_SQL}),
     hits AS (
        SELECT p.probe_id, s.location_name, s.series_id, s.reference_color
        FROM ({_PROBE_POINTS_SQL}) p JOIN labels l ON p.phenomenon_label = l.label
        JOIN ({CURRENT_SERIES_STATUS_SQL}) s ON s.parameter_name = l.stored AND {_INSIDE_SQL}),
     first AS (
        SELECT probe_id, location_name FROM hits
        QUALIFY row_number() OVER (PARTITION BY probe_id
                                   ORDER BY series_id NULLS FIRST, reference_color NULLS FIRST) = 1)
SELECT pr.probe_id, f.location_name FROM probes pr LEFT JOIN first f ON pr.probe_id = f.probe_id
"""

RESOLVE_CLICKS_SQL = f"""
SELECT r.probe_id, r.location_name, s.parameter_name, s.parameter_value, s.num_measurements,
       s.reference_color AS reference
FROM ({RESOLVE_LOCATIONS_SQL}) r JOIN ({CURRENT_SERIES_STATUS_SQL}) s ON r.location_name = s.location_name
"""

# Stations linked within the box, closed transitively; each group is named by its smallest station.
COLOCATED_STATION_GROUPS_SQL = """
WITH RECURSIVE stations AS (
    SELECT DISTINCT location, latitude, longitude FROM readings
    WHERE location IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
links AS (
    SELECT a.location AS al, a.latitude AS alat, a.longitude AS alon,
           b.location AS bl, b.latitude AS blat, b.longitude AS blon
    FROM stations a JOIN stations b
      ON abs(a.latitude - b.latitude) <= 0.0001 AND abs(a.longitude - b.longitude) <= 0.0001),
reach(al, alat, alon, bl, blat, blon) AS (
    SELECT * FROM links
    UNION
    SELECT r.al, r.alat, r.alon, l.bl, l.blat, l.blon
    FROM reach r JOIN links l ON r.bl = l.al AND r.blat = l.alat AND r.blon = l.alon),
named AS (
    SELECT al, alat, alon, arg_min(bl, (bl, blat, blon)) AS group_id FROM reach GROUP BY al, alat, alon)
SELECT al AS location, alat AS latitude, alon AS longitude, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM named
"""
