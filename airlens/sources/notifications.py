"""Queue batches of measurement notifications.

A batch holds ``records``; each record's ``body`` is a notification as JSON
text with ``MessageId``, ``Timestamp`` and ``MessageAttributes``, a map from
attribute name to ``{Type, Value}``.  ``Value`` is JSON text or a JSON number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.functions.columns import json_object
from airlens.schemas import NOTIFICATION_BATCH
from airlens.session import ensure_utc
from airlens.sources.tables import spread_small_scan

_ATTRIBUTE = T.StructType([T.StructField("Type", T.StringType()), T.StructField("Value", T.StringType())])
_ATTRIBUTES = T.MapType(T.StringType(), _ATTRIBUTE)

# Attribute objects whose Value is a JSON number: group 1 is the attribute
# name, group 2 the number exactly as written.
_NUMBER_VALUE = r'"([^"\\]+)"\s*:\s*\{[^{}]*?"Value"\s*:\s*(-?[0-9][0-9.eE+\-]*)'


def read_notification_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored queue batches (a file or a folder of them) with the declared schema."""
    ensure_utc(spark)
    reader = spark.read.schema(NOTIFICATION_BATCH)
    return reader.format(fmt).load(path)


def spread_for_parsing(batches: DataFrame) -> DataFrame:
    """Spread queue batches over the cluster when the scan yields fewer tasks than cores.

    Parsing bodies is CPU work per record; a few large input files would
    otherwise parse on a few cores.  With enough input splits nothing moves.
    """
    return spread_small_scan(batches)


def read_notifications(batches: DataFrame) -> DataFrame:
    """One row per record with its 0-based position and its parsed body.

    ``parse_ok`` is false when the body is not a JSON object; then
    ``message_id``, ``sent_text`` and ``attributes`` are null.  ``attributes``
    maps each attribute name to its ``Value`` as text; a JSON number keeps the
    digits it was written with.

    The parsed fields are produced by a one-row generator (``inline``), so a
    filter placed on them later (such as "rejected records only") stays above
    the parse instead of being pushed below it and repeating the JSON work
    for every reference.
    """
    records = batches.select("batch_id", "received_at",
                             F.posexplode("records").alias("record_index", "record"))
    body = F.col("record.body")
    top = json_object(body)
    staged = records.select(
        "batch_id", F.col("record_index").cast("int").alias("record_index"), "received_at",
        body.alias("body"), top.alias("_top"),
        F.regexp_extract_all(body, F.lit(_NUMBER_VALUE), 1).alias("_names"),
        F.regexp_extract_all(body, F.lit(_NUMBER_VALUE), 2).alias("_numbers"))
    attrs = F.from_json(F.try_element_at(F.col("_top"), F.lit("MessageAttributes")), _ATTRIBUTES)
    as_text = F.transform_values(
        attrs,
        lambda k, v: F.coalesce(F.get(F.col("_numbers"), F.array_position(F.col("_names"), k) - 1), v["Value"]))
    ok = F.col("_top").isNotNull()
    parsed = F.struct(
        ok.alias("parse_ok"),
        F.when(ok, F.try_element_at(F.col("_top"), F.lit("MessageId"))).alias("message_id"),
        F.when(ok, F.try_element_at(F.col("_top"), F.lit("Timestamp"))).alias("sent_text"),
        F.when(ok, as_text).alias("attributes"))
    return staged.select("batch_id", "record_index", "received_at", "body", F.inline(F.array(parsed)))
