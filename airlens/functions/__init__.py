"""Column expressions shared by the operators."""

from airlens.functions.columns import (
    epoch_ms_to_timestamp,
    iso_z_seconds,
    label_second_piece,
    nan_to_null,
    to_coordinate,
)

__all__ = [
    "epoch_ms_to_timestamp",
    "iso_z_seconds",
    "label_second_piece",
    "nan_to_null",
    "to_coordinate",
]
