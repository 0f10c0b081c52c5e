"""Scalar column expressions: parsing, casting and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlens.schemas import LATITUDE, LONGITUDE

# Notification times: date, 'T', time, a dot, 1 to 6 fraction digits and 'Z'.
ISO_Z_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"
ISO_Z_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_z_seconds(text: Column) -> Column:
    """Parse ISO UTC text with a 1-6 digit fraction and cut it to whole seconds.

    Any other form (no fraction, an offset, seven digits) gives null.
    """
    parsed = F.try_to_timestamp(text, F.lit(ISO_Z_TIME_FORMAT))
    return F.when(text.rlike(ISO_Z_TIME_PATTERN), F.date_trunc("second", parsed))


def nan_to_null(value: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(~F.isnan(value), value)


def to_coordinate(value: Column, kind: str) -> Column:
    """Round numeric text or a number half away from zero to the coordinate type.

    ``kind`` is ``"latitude"`` (decimal(8,6)) or ``"longitude"`` (decimal(9,6)).
    Non-numeric text and values that do not fit give null.  The value passes
    through decimal(38,18) so that written digits are rounded exactly.
    """
    target = LATITUDE if kind == "latitude" else LONGITUDE
    as_decimal = value.cast("string").try_cast("decimal(38,18)")
    return as_decimal.try_cast(target.simpleString())


def epoch_ms_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(millis)


def label_second_piece(label: Column) -> Column:
    """The second ``' - '``-separated piece of a label, or the whole label."""
    pieces = F.split(label, " - ")
    return F.when(F.size(pieces) > 1, F.get(pieces, 1)).otherwise(label)


def json_object(text: Column) -> Column:
    """The fields of a JSON object as a map of texts; null for any other text.

    Read as the only element of a list, so text after the object, a second
    object or single quotes are not taken for one.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(read) == 1, F.get(read, 0))
