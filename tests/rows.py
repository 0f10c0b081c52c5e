"""Builders for small made-up inputs used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from airlens.schemas import READING_STREAM


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def reading(message_id: str, arrival: str, measured: str, city, unit: str, latitude, value,
            sent: str | None = None, parameter: str = "pm25", location: str | None = "X - Y 1",
            source_type: str = "Government", source_name: str = "net", longitude="4.000000") -> tuple:
    """One reading row in stream-table column order (made-up values)."""
    return (
        message_id, ts(sent or arrival), ts(measured), "BE", location, city,
        None if latitude is None else Decimal(latitude), None if longitude is None else Decimal(longitude),
        source_type, source_name, parameter, unit, value, ts(arrival),
    )


def readings_frame(spark, rows):
    return spark.createDataFrame(rows, READING_STREAM)
