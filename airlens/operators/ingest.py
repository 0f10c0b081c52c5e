"""Notification ingestion: flatten, validate, de-duplicate and number readings.

The reading column contract (text lengths, coordinate decimals, parsed times
and values) is applied as column expressions, so every record gets a verdict
in one pass and bad records are set aside with a reason instead of failing
the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.columns import iso_z_seconds, to_coordinate
from airlens.operators.readings import assign_row_ids
from airlens.schemas import READING_COLUMNS

# Message attributes that fill the reading columns, by column.
ATTRIBUTE_OF_COLUMN = {
    "measurement_time_utc": "date_utc",
    "country_code": "country",
    "location": "location",
    "city": "city",
    "latitude": "latitude",
    "longitude": "longitude",
    "source_type": "sourceType",
    "source_name": "sourceName",
    "parameter_name": "parameter",
    "parameter_unit": "unit",
    "parameter_value": "value",
}
REQUIRED_ATTRIBUTES = list(ATTRIBUTE_OF_COLUMN.values())

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["malformed_json", "missing_attribute", "bad_time", "bad_value",
                  "bad_coordinates", "bad_length"]

# Longest text accepted: country codes hold 2 characters, other text 255.
COUNTRY_LENGTH = 2
TEXT_LENGTH = 255

# Order in which a batch's records are taken: queue time, batch, position.
ARRIVAL_ORDER = ("received_at", "batch_id", "record_index")


def _attr(name: str) -> Column:
    return F.try_element_at(F.col("attributes"), F.lit(name))


def _flat_columns() -> list[Column]:
    text = {c: _attr(a) for c, a in ATTRIBUTE_OF_COLUMN.items()}
    return [
        F.col("message_id"),
        iso_z_seconds(F.col("sent_text")).alias("message_send_time_utc"),
        iso_z_seconds(text["measurement_time_utc"]).alias("measurement_time_utc"),
        text["country_code"].alias("country_code"),
        text["location"].alias("location"),
        text["city"].alias("city"),
        to_coordinate(text["latitude"], "latitude").alias("latitude"),
        to_coordinate(text["longitude"], "longitude").alias("longitude"),
        text["source_type"].alias("source_type"),
        text["source_name"].alias("source_name"),
        text["parameter_name"].alias("parameter_name"),
        text["parameter_unit"].alias("parameter_unit"),
        text["parameter_value"].try_cast("double").alias("parameter_value"),
    ]


def normalize_readings(notifications: DataFrame) -> DataFrame:
    """The 13 reading columns of every parsable notification; unparsable fields are null."""
    return (notifications.where(F.col("parse_ok"))
            .select("batch_id", "record_index", *_flat_columns()))


def _reject_reason() -> Column:
    attrs_missing = F.lit(False)
    for name in REQUIRED_ATTRIBUTES:
        attrs_missing = attrs_missing | _attr(name).isNull()
    missing = F.col("message_id").isNull() | F.col("sent_text").isNull() | attrs_missing
    bad_time = F.col("message_send_time_utc").isNull() | F.col("measurement_time_utc").isNull()
    value = F.col("parameter_value")
    bad_value = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    bad_coordinates = F.col("latitude").isNull() | F.col("longitude").isNull()
    too_long = F.length("country_code") > COUNTRY_LENGTH
    for c in ("message_id", "location", "city", "source_type", "source_name", "parameter_name", "parameter_unit"):
        too_long = too_long | (F.length(c) > TEXT_LENGTH)
    return (F.when(~F.col("parse_ok"), "malformed_json")
            .when(missing, "missing_attribute")
            .when(bad_time, "bad_time")
            .when(bad_value, "bad_value")
            .when(bad_coordinates, "bad_coordinates")
            .when(too_long, "bad_length"))


def judge_notifications(notifications: DataFrame) -> DataFrame:
    """Every record with its reading columns and ``reject_reason`` (null when accepted)."""
    flat = notifications.select(
        "batch_id", "record_index", "received_at", "body", "parse_ok", "sent_text", "attributes",
        *_flat_columns())
    return flat.withColumn("reject_reason", _reject_reason())


def validate_readings(notifications: DataFrame) -> DataFrame:
    """Record key, message id and reject reason of every record."""
    return judge_notifications(notifications).select("batch_id", "record_index", "message_id", "reject_reason")


def reject_summary(notifications: DataFrame) -> DataFrame:
    """Records per validation outcome; the null reason counts accepted records."""
    return validate_readings(notifications).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("num_records"))


def quarantined(judged: DataFrame) -> DataFrame:
    """Rejected records with their reason and body, for inspection and replay."""
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "batch_id", "record_index", "received_at", "body", "reject_reason")


def accepted(judged: DataFrame) -> DataFrame:
    """Accepted records: ordering columns plus the 13 reading columns."""
    return judged.where(F.col("reject_reason").isNull()).select(*ARRIVAL_ORDER, *READING_COLUMNS)


def first_accepted(accepted_rows: DataFrame) -> DataFrame:
    """One row per message id: the first accepted copy in arrival order.

    A ``min_by`` per message, so copies combine before the shuffle.
    """
    columns = accepted_rows.columns
    picked = accepted_rows.groupBy("message_id").agg(
        F.min_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("_first"))
    return picked.select([F.col(f"_first.{c}").alias(c) for c in columns])


def number_readings(rows: DataFrame, start: int = 0) -> DataFrame:
    """Give readings row numbers after ``start`` in arrival order; of the ordering columns, ``received_at`` stays."""
    numbered = assign_row_ids(rows, order_by=ARRIVAL_ORDER, start=start)
    return numbered.select("row", *READING_COLUMNS, "received_at")
