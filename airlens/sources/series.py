"""Stored responses of the sensor-series API: catalog documents and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.columns import epoch_ms_to_timestamp
from airlens.schemas import SERIES_PAYLOAD


def read_series_catalog(listing: DataFrame, details: DataFrame) -> DataFrame:
    """One detail document per listed series: the most recently fetched one.

    Documents of unlisted series and listed series without a document are
    absent.  Ids compare as exact text.
    """
    listed = details.join(listing.select("id").distinct(), "id", "left_semi")
    newest = listed.groupBy("id").agg(F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("_d"))
    return newest.select("id", F.col("_d.fetched_at").alias("fetched_at"), F.col("_d.body").alias("body"))


def series_id_from_text(text) -> F.Column:
    """Series ids are digit strings; anything else has no id."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def read_series_samples(responses: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per sample of every stored time-series response.

    The payload maps a series id to ``{"values": [{"timestamp", "value"}]}``;
    ``sample_time`` is the epoch-millisecond timestamp as UTC.  Duplicates and
    samples outside the requested span are kept; an empty list gives no row.
    ``with_position`` adds the sample's 0-based place in its list.
    """
    series = responses.select(
        "response_id", "fetched_at",
        F.explode(F.from_json("body", SERIES_PAYLOAD)).alias("_key", "_series"))
    samples = series.select(
        "response_id", "fetched_at", "_key",
        F.posexplode(F.col("_series.values")).alias("_pos", "_sample"))
    columns = [
        "response_id", "fetched_at",
        series_id_from_text(F.col("_key")).alias("series_id"),
        epoch_ms_to_timestamp(F.col("_sample.timestamp")).alias("sample_time"),
        F.col("_sample.value").alias("value"),
    ]
    if with_position:
        columns.append(F.col("_pos").alias("position"))
    return samples.select(*columns)
