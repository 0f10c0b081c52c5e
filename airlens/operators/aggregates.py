"""Operators over decoded window results: outcomes, history and latest per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.schemas import CITY_AGGREGATE_COLUMNS, CITY_KEYS

# A window result is usable when it decoded and names its key and window end.
REQUIRED_FIELDS = ("parameter_name", "city", "parameter_unit", "evaluation_time_utc")


def succeeded() -> Column:
    ok = F.col("decoded")
    for name in REQUIRED_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return F.coalesce(ok, F.lit(False))


def sequence_order(sequence: Column) -> Column:
    """Orders digit strings as numbers of any length: (digit count, digits)."""
    digits = F.regexp_replace(sequence, "^0+(?=.)", "")
    return F.struct(F.length(digits).alias("n"), digits.alias("d"))


def write_outcomes(records: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Succeeded and failed records per incoming batch.

    With ``batches``, a batch without records is reported with zero counts.
    """
    ok = succeeded()
    counts = records.groupBy("batch_id").agg(
        F.count_if(ok).cast("int").alias("num_succeeded"),
        F.count_if(~ok).cast("int").alias("num_failed"))
    if batches is None:
        return counts
    return batches.select("batch_id").join(counts, "batch_id", "left").select(
        "batch_id", F.coalesce("num_succeeded", F.lit(0)).alias("num_succeeded"),
        F.coalesce("num_failed", F.lit(0)).alias("num_failed"))


def aggregate_history(records: DataFrame) -> DataFrame:
    """Every distinct window result per key and window end; the greatest sequence wins."""
    good = records.where(succeeded())
    keys = [*CITY_KEYS, "evaluation_time_utc"]
    best = good.groupBy(*keys).agg(F.max_by(
        F.struct(*CITY_AGGREGATE_COLUMNS), sequence_order(F.col("sequence_number"))).alias("_r"))
    return best.select([F.col(f"_r.{c}").alias(c) for c in CITY_AGGREGATE_COLUMNS])


def latest_per_key(results: DataFrame, order: Column) -> DataFrame:
    """The newest result per (parameter, city, unit) by ``order``, combined map-side."""
    best = results.groupBy(*CITY_KEYS).agg(F.max_by(F.struct(*CITY_AGGREGATE_COLUMNS), order).alias("_r"))
    return best.select([F.col(f"_r.{c}").alias(c) for c in CITY_AGGREGATE_COLUMNS])


def store_items(records: DataFrame) -> DataFrame:
    """Succeeded records as store items with their ordering key (window end, sequence)."""
    return records.where(succeeded()).select(
        *CITY_AGGREGATE_COLUMNS,
        F.struct(F.col("evaluation_time_utc").alias("t"), sequence_order(F.col("sequence_number")).alias("s"))
        .alias("item_order"))
