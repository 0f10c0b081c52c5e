"""Sensor-series jobs: catalog metadata, status per fetch, history and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators import series as ops
from airlens.schemas import SERIES_METADATA, SERIES_METADATA_COLUMNS, SERIES_METADATA_CSV_HEADER, SERIES_STATUS
from airlens.session import work_folder
from airlens.sinks import tables as sinks
from airlens.sources.series import read_series_catalog, read_series_samples
from airlens.sources.tables import read_table


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_series_catalog(read_table(spark, tables_dir, "series_listing"),
                               read_table(spark, tables_dir, "series_details"))


def metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.build_series_metadata(catalog(spark, tables_dir))


def samples(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    return read_series_samples(read_table(spark, tables_dir, "series_values"), with_position)


# --------------------------------------------------------------------------- catalog jobs

def read_series_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored detail document per listed series."""
    return catalog(spark, tables_dir)


def flatten_series_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, station, coordinates and phenomenon of each catalog document."""
    return ops.flatten_series_metadata(catalog(spark, tables_dir))


def explode_reference_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reference band of each catalog document."""
    return ops.explode_reference_bands(catalog(spark, tables_dir))


def write_metadata_table(spark: SparkSession, tables_dir: str, folder: str) -> tuple[str, str]:
    """Build the metadata table, store it and export it as CSV; returns both paths."""
    table = f"{folder}/series_metadata"
    csv = f"{folder}/series_metadata_csv"
    built = metadata(spark, tables_dir)
    built.write.mode("errorifexists").parquet(table)
    stored = spark.read.schema(SERIES_METADATA).parquet(table)
    export_metadata_csv(stored, csv)
    return table, csv


def build_series_metadata(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Build the metadata table, store it with its CSV export, and return the stored table."""
    table, _ = write_metadata_table(spark, tables_dir, work_folder(spark, "metadata", folder))
    return spark.read.schema(SERIES_METADATA).parquet(table)


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series ids of the metadata."""
    return ops.distinct_series(metadata(spark, tables_dir))


def catalog_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed series without a document and documents of unlisted series."""
    return ops.catalog_mismatches(read_table(spark, tables_dir, "series_listing"),
                                  read_table(spark, tables_dir, "series_details"))


# Metadata columns in the CSV file's order (longitude before latitude).
CSV_COLUMN_ORDER = ["series_id", "location_id", "location_name", "longitude", "latitude", "parameter_name",
                    "reference_value_lower", "reference_value_upper", "reference_color"]


def export_metadata_csv(meta: DataFrame, path: str) -> None:
    sinks.export_csv(meta.select(*CSV_COLUMN_ORDER), path, header=SERIES_METADATA_CSV_HEADER)


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata CSV export back in the table layout.

    Header names map to columns by position: hyphens become underscores,
    ``phenomenon`` becomes ``parameter_name`` and ``reference-value-color``
    becomes ``reference_color``.
    """
    types = {f.name: f for f in SERIES_METADATA.fields}
    file_schema = T.StructType([types[c] for c in CSV_COLUMN_ORDER])
    return sinks.read_csv(spark, path, file_schema).select(*SERIES_METADATA_COLUMNS)


def export_series_metadata_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the metadata as CSV in the catalog header layout and read it back."""
    path = f"{work_folder(spark, 'metadata-csv', folder)}/series_metadata_csv"
    export_metadata_csv(metadata(spark, tables_dir), path)
    return read_metadata_csv(spark, path)


# --------------------------------------------------------------------------- sample jobs

def read_series_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored time-series responses as one row per sample."""
    return samples(spark, tables_dir)


def restrict_to_known_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of series present in the metadata."""
    return ops.restrict_to_known_series(samples(spark, tables_dir), metadata(spark, tables_dir))


def samples_in_timespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples inside the three hours ending at their response's fetch time."""
    return ops.samples_in_timespan(samples(spark, tables_dir))


def valid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples without missing or placeholder values."""
    return ops.valid_samples(samples(spark, tables_dir))


def series_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-hour mean and count of valid samples per known series and response."""
    return ops.series_means(ops.status_samples(samples(spark, tables_dir), metadata(spark, tables_dir)))


def _all_series_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = ops.valid_samples(ops.samples_in_timespan(samples(spark, tables_dir)))
    return ops.series_means(kept)


def enrich_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each three-hour series mean with its metadata, one row per band."""
    return ops.enrich_series(_all_series_means(spark, tables_dir), metadata(spark, tables_dir))


def classify_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series means with the reference band that holds them."""
    return ops.classify_bands(ops.enrich_series(_all_series_means(spark, tables_dir), metadata(spark, tables_dir)))


def series_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a series moved to a reference band of another colour."""
    return ops.status_changes(classify_bands(spark, tables_dir))


def unmatched_series_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of known series that fall in no band."""
    meta = metadata(spark, tables_dir)
    means = ops.series_means(ops.status_samples(samples(spark, tables_dir), meta))
    return ops.unmatched_series_means(means, meta)


# --------------------------------------------------------------------------- status tables

STORED_STATUS = T.StructType([*SERIES_STATUS.fields, T.StructField("response_id", T.LongType())])


def append_series_history(status_rows: DataFrame, history: str) -> None:
    """Append status rows, which also carry their ``response_id``, to the history table.

    History is partitioned by fetch day and response and written with dynamic
    partition overwrite, so storing a response again replaces its rows instead
    of adding copies, and responses fetched in the same second stay apart.
    Each task writes a file per response it holds rows of, so a response's
    rows should be in one task.
    """
    dated = status_rows.withColumn("fetch_date", F.to_date("measurement_fetch_time_utc"))
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fetch_date", "response_id").parquet(history))


def latest_response(responses: DataFrame) -> DataFrame:
    """The stored response with the greatest fetch time, then greatest id (one row)."""
    return responses.orderBy(F.col("fetched_at").desc(), F.col("response_id").desc()).limit(1)


def latest_only(responses: DataFrame, latest: DataFrame) -> DataFrame:
    return responses.join(latest, "response_id", "left_semi").select(*responses.columns)


def refresh_series_status_run(response: DataFrame, metadata_table: DataFrame, history: str, current: str) -> DataFrame:
    """One refresh: classify one fetch's stored response, append it to history, replace current.

    ``current`` is a versioned snapshot, so readers see the previous or the
    new status; a fetch that keeps no row publishes an empty table.
    """
    rows = ops.series_status(read_series_samples(response), metadata_table, more=("response_id",)).persist()
    append_series_history(rows, history)
    status = rows.drop("response_id")
    sinks.replace_snapshot(status, current)
    rows.unpersist()
    return status


def refresh_series_status_all(spark: SparkSession, tables_dir: str, folder: str) -> tuple[str, str]:
    """Run the refresh for every stored fetch: history gets all runs, current the latest run.

    All fetches are classified in one distributed pass; the result equals
    calling the per-fetch refresh in fetch order.  Whole responses are spread
    over the tasks before they are parsed.  Their means need no other shuffle,
    and the history gets one file per response.
    """
    meta_table, _ = write_metadata_table(spark, tables_dir, folder)
    meta = spark.read.schema(SERIES_METADATA).parquet(meta_table)
    responses = read_table(spark, tables_dir, "series_values")
    spread = responses.repartition("response_id")
    status = ops.series_status(read_series_samples(spread), meta, more=("response_id",))
    history, current = f"{folder}/series_history", f"{folder}/series_current"
    append_series_history(status, history)
    latest = latest_response(responses.select("response_id", "fetched_at")).first()
    latest_rows = read_history(spark, history, F.col("response_id") == F.lit(latest and latest.response_id))
    sinks.replace_snapshot(latest_rows, current)
    return history, current


def read_history(spark: SparkSession, history: str, where: Column | None = None) -> DataFrame:
    """The stored status rows; ``where`` may also test their ``response_id`` and reads only the folders it needs."""
    stored = spark.read.schema(STORED_STATUS).parquet(history)
    kept = stored if where is None else stored.where(where)
    return kept.select(*SERIES_STATUS.fieldNames())


def refresh_series_status(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Classified three-hour means of every stored fetch, as stored in the history table."""
    history, _ = refresh_series_status_all(spark, tables_dir, work_folder(spark, "series-status", folder))
    return read_history(spark, history)


def current_status_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the latest refresh writes, computed without storing them."""
    responses = read_table(spark, tables_dir, "series_values")
    latest = latest_response(responses).select("response_id")
    return ops.series_status(read_series_samples(latest_only(responses, latest)), metadata(spark, tables_dir))


def current_series_status(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The current status table after refreshing every stored fetch."""
    _, current = refresh_series_status_all(spark, tables_dir, work_folder(spark, "series-status", folder))
    return sinks.read_snapshot(spark, current, SERIES_STATUS)


def band_summary_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and rows per band colour, per fetch and phenomenon."""
    return ops.band_summary(ops.series_status(samples(spark, tables_dir), metadata(spark, tables_dir)))


def series_sample_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated sample history per series over all stored responses."""
    return ops.series_sample_history(samples(spark, tables_dir, with_position=True))


def daily_series_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of valid samples per series from the sample history."""
    return ops.daily_series_means(series_sample_history(spark, tables_dir))


# --------------------------------------------------------------------------- SQL statements of results

# One row per sample of every stored response, with its place in its list.
SERIES_SAMPLES_SQL = """
WITH keys AS (
    SELECT response_id, fetched_at, body, unnest(json_keys(body)) AS k FROM series_values),
lists AS (
    SELECT response_id, fetched_at, k,
           CAST(json_extract(body, '$."' || k || '".values') AS STRUCT("timestamp" BIGINT, "value" DOUBLE)[]) AS vs
    FROM keys),
samples AS (
    SELECT response_id, fetched_at, k, unnest(vs) AS v, generate_subscripts(vs, 1) AS position FROM lists)
SELECT response_id, fetched_at,
       CASE WHEN regexp_full_match(k, '[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS series_id,
       make_timestamp(v."timestamp" * 1000) AS sample_time, v."value" AS value, position
FROM samples
"""

READ_SERIES_VALUES_SQL = f"""
SELECT response_id, fetched_at, series_id, sample_time, value FROM ({SERIES_SAMPLES_SQL})
"""

SAMPLES_IN_TIMESPAN_SQL = f"""
SELECT response_id, fetched_at, series_id, sample_time, value FROM ({SERIES_SAMPLES_SQL})
WHERE sample_time >= fetched_at - INTERVAL 3 HOURS AND sample_time <= fetched_at
"""

VALID_SAMPLES_SQL = f"""
SELECT response_id, fetched_at, series_id, sample_time, value FROM ({SERIES_SAMPLES_SQL})
WHERE value IS NOT NULL AND value <> -99.99
"""

SERIES_SAMPLE_HISTORY_SQL = f"""
SELECT series_id, sample_time, response_id, value FROM ({SERIES_SAMPLES_SQL})
WHERE series_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, sample_time
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
"""

DAILY_SERIES_MEANS_SQL = f"""
SELECT series_id, CAST(sample_time AS DATE) AS sample_date, avg(value) AS parameter_value,
       CAST(count(value) AS INTEGER) AS num_measurements
FROM ({SERIES_SAMPLE_HISTORY_SQL})
WHERE value IS NOT NULL AND value <> -99.99
GROUP BY series_id, CAST(sample_time AS DATE)
"""

CATALOG_MISMATCHES_SQL = """
SELECT id, 'listed_only' AS issue FROM series_listing WHERE id NOT IN (SELECT id FROM series_details)
UNION ALL
SELECT DISTINCT id, 'detail_only' AS issue FROM series_details WHERE id NOT IN (SELECT id FROM series_listing)
"""

# The newest stored document of every listed series.
READ_SERIES_CATALOG_SQL = """
SELECT id, fetched_at, body FROM series_details WHERE id IN (SELECT id FROM series_listing)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

# Series-level fields of each catalog document and its band list (the grey default band when absent).
SERIES_DOCUMENTS_SQL = f"""
SELECT TRY_CAST(id AS BIGINT) AS series_id,
       TRY_CAST(json_extract_string(body, '$.station.properties.id') AS BIGINT) AS location_id,
       json_extract_string(body, '$.station.properties.label') AS location_name,
       TRY_CAST(TRY_CAST(json_extract_string(body, '$.station.geometry.coordinates[1]') AS DECIMAL(38,18))
                AS DECIMAL(8,6)) AS latitude,
       TRY_CAST(TRY_CAST(json_extract_string(body, '$.station.geometry.coordinates[0]') AS DECIMAL(38,18))
                AS DECIMAL(9,6)) AS longitude,
       json_extract_string(body, '$.parameters.phenomenon.label') AS parameter_name,
       CASE WHEN json_type(body, '$.statusIntervals') IS NULL OR json_type(body, '$.statusIntervals') = 'NULL'
            THEN ['{{"color": "#888888"}}'::JSON]
            ELSE CAST(json_extract(body, '$.statusIntervals') AS JSON[]) END AS bands
FROM ({READ_SERIES_CATALOG_SQL})
"""

FLATTEN_SERIES_METADATA_SQL = f"""
SELECT series_id, location_id, location_name, latitude, longitude, parameter_name,
       CAST(len(bands) AS INTEGER) AS num_bands
FROM ({SERIES_DOCUMENTS_SQL})
"""

_BANDS_SQL = f"""
SELECT * EXCLUDE (bands), unnest(bands) AS b, generate_subscripts(bands, 1) - 1 AS band_index
FROM ({SERIES_DOCUMENTS_SQL})
"""


def _bound_sql(field: str) -> str:
    value = f"TRY_CAST(b->>'$.{field}' AS DOUBLE)"
    return f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END"


EXPLODE_REFERENCE_BANDS_SQL = f"""
SELECT series_id, CAST(band_index AS INTEGER) AS band_index,
       {_bound_sql("lower")} AS reference_value_lower, {_bound_sql("upper")} AS reference_value_upper,
       b->>'$.color' AS reference_color
FROM ({_BANDS_SQL})
"""

BUILD_SERIES_METADATA_SQL = f"""
SELECT series_id, location_id, location_name, latitude, longitude, parameter_name,
       {_bound_sql("lower")} AS reference_value_lower, {_bound_sql("upper")} AS reference_value_upper,
       b->>'$.color' AS reference_color
FROM ({_BANDS_SQL})
"""

EXPORT_SERIES_METADATA_CSV_SQL = BUILD_SERIES_METADATA_SQL

DISTINCT_SERIES_SQL = f"SELECT DISTINCT series_id FROM ({BUILD_SERIES_METADATA_SQL})"

RESTRICT_TO_KNOWN_SERIES_SQL = f"""
SELECT response_id, fetched_at, series_id, sample_time, value FROM ({SERIES_SAMPLES_SQL})
WHERE series_id IN ({DISTINCT_SERIES_SQL})
"""

_KEPT_SAMPLES_SQL = f"""
SELECT * FROM ({SERIES_SAMPLES_SQL})
WHERE sample_time >= fetched_at - INTERVAL 3 HOURS AND sample_time <= fetched_at
  AND value IS NOT NULL AND value <> -99.99
"""


def _means_sql(known_only: bool) -> str:
    known = f"AND series_id IN ({DISTINCT_SERIES_SQL})" if known_only else ""
    return f"""
SELECT response_id, fetched_at, series_id, avg(value) AS parameter_value,
       CAST(count(value) AS INTEGER) AS num_measurements
FROM ({_KEPT_SAMPLES_SQL}) WHERE TRUE {known}
GROUP BY response_id, fetched_at, series_id
"""


SERIES_MEANS_SQL = _means_sql(True)


def _enriched_sql(means: str) -> str:
    return f"""
SELECT m.response_id, m.fetched_at, m.series_id, m.parameter_value, m.num_measurements,
       md.location_id, md.location_name, md.latitude, md.longitude, md.parameter_name,
       md.reference_value_lower, md.reference_value_upper, md.reference_color
FROM ({means}) m LEFT JOIN ({BUILD_SERIES_METADATA_SQL}) md ON m.series_id = md.series_id
"""


_HOLDS_SQL = ("(reference_value_lower IS NULL OR (reference_value_lower <= parameter_value "
              "AND parameter_value < reference_value_upper))")

ENRICH_SERIES_SQL = _enriched_sql(_means_sql(False))

CLASSIFY_BANDS_SQL = f"SELECT * FROM ({ENRICH_SERIES_SQL}) WHERE coalesce({_HOLDS_SQL}, FALSE)"

SERIES_STATUS_CHANGES_SQL = f"""
WITH runs AS (
    SELECT * FROM ({CLASSIFY_BANDS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY series_id, response_id
        ORDER BY reference_value_lower DESC NULLS LAST, reference_value_upper DESC NULLS LAST,
                 reference_color DESC NULLS LAST) = 1),
pairs AS (
    SELECT *, lag(response_id) OVER w IS NOT NULL AS has_previous, lag(fetched_at) OVER w AS previous_fetched_at,
           lag(reference_color) OVER w AS previous_color
    FROM runs WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at, response_id))
SELECT series_id, response_id, fetched_at, location_name, parameter_name, parameter_value, reference_color,
       previous_fetched_at, previous_color
FROM pairs WHERE has_previous AND reference_color IS DISTINCT FROM previous_color
"""

UNMATCHED_SERIES_MEANS_SQL = f"""
SELECT * FROM ({SERIES_MEANS_SQL}) m
WHERE NOT EXISTS (
    SELECT 1 FROM ({_enriched_sql(SERIES_MEANS_SQL)}) e
    WHERE e.response_id = m.response_id AND e.series_id = m.series_id AND coalesce({_HOLDS_SQL}, FALSE))
"""

_STATUS_COLUMNS_SQL = """
    fetched_at AS measurement_fetch_time_utc, series_id, location_id, location_name, latitude, longitude,
    parameter_name, parameter_value, num_measurements, reference_value_lower, reference_value_upper,
    reference_color
"""

REFRESH_SERIES_STATUS_SQL = f"""
SELECT {_STATUS_COLUMNS_SQL} FROM ({_enriched_sql(SERIES_MEANS_SQL)}) WHERE coalesce({_HOLDS_SQL}, FALSE)
"""

_LATEST_RESPONSE_SQL = """
SELECT response_id FROM series_values ORDER BY fetched_at DESC, response_id DESC LIMIT 1
"""

CURRENT_SERIES_STATUS_SQL = f"""
SELECT {_STATUS_COLUMNS_SQL} FROM ({_enriched_sql(SERIES_MEANS_SQL)})
WHERE coalesce({_HOLDS_SQL}, FALSE) AND response_id IN ({_LATEST_RESPONSE_SQL})
"""

BAND_SUMMARY_PER_RUN_SQL = f"""
SELECT measurement_fetch_time_utc, parameter_name, reference_color, count(DISTINCT series_id) AS num_series,
       count(*) AS num_rows
FROM ({REFRESH_SERIES_STATUS_SQL})
GROUP BY measurement_fetch_time_utc, parameter_name, reference_color
"""
