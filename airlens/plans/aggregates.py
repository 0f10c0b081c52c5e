"""Serving-store jobs over the encoded window stream (``aggregate_batches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import aggregates as ops
from airlens.session import work_folder
from airlens.sources.aggregates import read_aggregate_records
from airlens.sources.tables import read_table
from airlens.streaming.aggregates import read_aggregate_stream, read_served, start_serving
from airlens.streaming.replay import land_in_order
from airlens.streaming.state import cluster_parallelism


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_aggregate_records(read_table(spark, tables_dir, "aggregate_batches"))


def decode_aggregate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream record unnested and decoded."""
    return records(spark, tables_dir)


def write_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Succeeded and failed records per incoming batch."""
    batches = read_table(spark, tables_dir, "aggregate_batches")
    return ops.write_outcomes(read_aggregate_records(batches), batches)


def aggregate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct window result per key and window end."""
    return ops.aggregate_history(records(spark, tables_dir))


def serve_latest_aggregates(spark: SparkSession, tables_dir: str, folder: str | None = None,
                            num_slices: int = 2) -> DataFrame:
    """Maintain the serving store from the stored stream batches, in batch order, as a stream.

    The stored batches are replayed into a landing folder in ``batch_id``
    order and read as a file stream; each micro-batch is upserted into the
    store and its outcomes recorded, and the checkpoint lets a restarted job
    continue where it stopped.
    """
    root = work_folder(spark, "serving", folder)
    landing = f"{root}/landing"
    for _ in land_in_order(read_table(spark, tables_dir, "aggregate_batches"), landing, ("batch_id",), num_slices):
        start_serving(read_aggregate_stream(spark, f"{landing}/slice-*"),
                      f"{root}/store", f"{root}/outcomes", f"{root}/checkpoint",
                      state_partition_count=cluster_parallelism(spark)).awaitTermination()
    return read_served(spark, f"{root}/store")


# --------------------------------------------------------------------------- SQL statements of results

DECODE_AGGREGATE_RECORDS_SQL = """
WITH records AS (
    SELECT batch_id, unnest(records) AS r, generate_subscripts(records, 1) - 1 AS record_index
    FROM aggregate_batches),
texts AS (
    SELECT batch_id, CAST(record_index AS INTEGER) AS record_index,
           r.kinesis.sequenceNumber AS sequence_number, r.kinesis.partitionKey AS partition_key,
           try(decode(from_base64(r.kinesis.data))) AS text
    FROM records),
checked AS (
    SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE FALSE END
                  AS decoded
    FROM texts),
payloads AS (SELECT *, CASE WHEN decoded THEN text END AS j FROM checked)
SELECT batch_id, record_index, sequence_number, partition_key, decoded,
       json_extract_string(j, '$.parameter_name') AS parameter_name,
       json_extract_string(j, '$.city') AS city,
       TRY_CAST(TRY_CAST(json_extract_string(j, '$.latitude') AS DECIMAL(38,18)) AS DECIMAL(8,6)) AS latitude,
       TRY_CAST(TRY_CAST(json_extract_string(j, '$.longitude') AS DECIMAL(38,18)) AS DECIMAL(9,6)) AS longitude,
       TRY_CAST(json_extract_string(j, '$.parameter_value') AS DOUBLE) AS parameter_value,
       json_extract_string(j, '$.parameter_unit') AS parameter_unit,
       TRY_CAST(json_extract_string(j, '$.num_measurements') AS INTEGER) AS num_measurements,
       try_strptime(json_extract_string(j, '$.evaluation_time_utc'), '%Y-%m-%d %H:%M:%S') AS evaluation_time_utc
FROM payloads
"""

_SUCCEEDED_SQL = ("decoded AND parameter_name IS NOT NULL AND city IS NOT NULL AND parameter_unit IS NOT NULL "
                  "AND evaluation_time_utc IS NOT NULL")

# Sequence numbers compare as numbers of any length: digit count, then digits.
_SEQUENCE_DIGITS_SQL = "CASE WHEN ltrim(sequence_number, '0') = '' THEN '0' ELSE ltrim(sequence_number, '0') END"

_AGGREGATE_COLUMNS_SQL = ("parameter_name, city, latitude, longitude, parameter_value, parameter_unit, "
                          "num_measurements, evaluation_time_utc")

WRITE_OUTCOMES_SQL = f"""
SELECT b.batch_id,
       CAST(count(*) FILTER (WHERE d.record_index IS NOT NULL AND coalesce({_SUCCEEDED_SQL}, FALSE)) AS INTEGER)
           AS num_succeeded,
       CAST(count(*) FILTER (WHERE d.record_index IS NOT NULL AND NOT coalesce({_SUCCEEDED_SQL}, FALSE))
            AS INTEGER) AS num_failed
FROM aggregate_batches b LEFT JOIN ({DECODE_AGGREGATE_RECORDS_SQL}) d ON b.batch_id = d.batch_id
GROUP BY b.batch_id
"""

AGGREGATE_HISTORY_SQL = f"""
SELECT {_AGGREGATE_COLUMNS_SQL} FROM ({DECODE_AGGREGATE_RECORDS_SQL})
WHERE {_SUCCEEDED_SQL}
QUALIFY row_number() OVER (PARTITION BY parameter_name, city, parameter_unit, evaluation_time_utc
                           ORDER BY length({_SEQUENCE_DIGITS_SQL}) DESC, {_SEQUENCE_DIGITS_SQL} DESC) = 1
"""

SERVE_LATEST_AGGREGATES_SQL = f"""
SELECT {_AGGREGATE_COLUMNS_SQL} FROM ({DECODE_AGGREGATE_RECORDS_SQL})
WHERE {_SUCCEEDED_SQL}
QUALIFY row_number() OVER (PARTITION BY parameter_name, city, parameter_unit
                           ORDER BY evaluation_time_utc DESC, length({_SEQUENCE_DIGITS_SQL}) DESC,
                                    {_SEQUENCE_DIGITS_SQL} DESC) = 1
"""
