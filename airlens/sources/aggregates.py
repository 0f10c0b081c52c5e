"""Encoded window results from the aggregate stream.

A stream batch holds records whose ``kinesis.data`` is base64 of UTF-8 JSON
carrying one city aggregate.  Decoding is all built-in expressions:
``try_to_binary`` (base64), ``try_validate_utf8`` and ``from_json``; a record
that fails any step is marked undecoded instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.columns import json_object, to_coordinate
from airlens.schemas import AGGREGATE_PAYLOAD, CITY_AGGREGATE_COLUMNS

AGGREGATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_payload(data: Column) -> tuple[Column, Column]:
    """(decoded flag, payload struct) of base64 text holding a JSON object."""
    raw = F.try_to_binary(data, F.lit("base64"))
    text = F.try_validate_utf8(raw.cast("string"))
    return json_object(text).isNotNull(), F.from_json(text, AGGREGATE_PAYLOAD)


def read_aggregate_records(batches: DataFrame) -> DataFrame:
    """One row per record with its position, stream metadata and decoded aggregate."""
    records = batches.select("batch_id", F.posexplode("records").alias("record_index", "r"))
    decoded, payload = decode_payload(F.col("r.kinesis.data"))
    staged = records.select(
        "batch_id", F.col("record_index").cast("int").alias("record_index"),
        F.col("r.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("r.kinesis.partitionKey").alias("partition_key"),
        decoded.alias("decoded"), payload.alias("_p"))
    ok = F.col("decoded")
    fields = [
        F.col("_p.parameter_name").alias("parameter_name"),
        F.col("_p.city").alias("city"),
        to_coordinate(F.col("_p.latitude"), "latitude").alias("latitude"),
        to_coordinate(F.col("_p.longitude"), "longitude").alias("longitude"),
        F.col("_p.parameter_value").alias("parameter_value"),
        F.col("_p.parameter_unit").alias("parameter_unit"),
        F.col("_p.num_measurements").try_cast("int").alias("num_measurements"),
        F.try_to_timestamp(F.col("_p.evaluation_time_utc"), F.lit(AGGREGATE_TIME_FORMAT)).alias("evaluation_time_utc"),
    ]
    return staged.select(
        "batch_id", "record_index", "sequence_number", "partition_key", "decoded",
        *[F.when(ok, f).alias(name) for f, name in zip(fields, CITY_AGGREGATE_COLUMNS)])
