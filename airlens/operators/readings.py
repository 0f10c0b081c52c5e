"""Operators over the reading stream and the reading table.

Readings arrive with redeliveries: the same ``message_id`` may come more than
once.  Jobs that count each message once keep, per message, the copy with the
earliest send time, then the earliest arrival (``first_per_message``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.columns import nan_to_null
from airlens.functions.joins import broadcast_if_small
from airlens.functions.measures import (
    city_measures,
    city_partials,
    finish_city_partials,
    merge_city_partials,
)
from airlens.schemas import CITY_AGGREGATE_COLUMNS, CITY_KEYS

SENTINEL = -99.99


# --------------------------------------------------------------------------- time helpers

def timestamp_literal(value) -> Column:
    """A timestamp literal from text or a datetime (naive values are UTC); null for ``None``, as of an empty table."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def interval(text: str) -> Column:
    """An interval literal such as ``'3 hours'``."""
    return F.expr(f"INTERVAL {text}")


def interval_micros(text: str) -> int:
    """Length of a day-time interval such as ``'5 minutes'`` in microseconds."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * scale * 1_000_000)


def latest_time_text(df: DataFrame, column: str) -> str | None:
    """Greatest value of a timestamp column as UTC text (one scalar to the driver)."""
    row = df.agg(F.date_format(F.max(column), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()
    return row["t"] if row else None


# --------------------------------------------------------------------------- de-duplication

def first_per_message(df: DataFrame,
                      order_by: tuple[str, ...] = ("message_send_time_utc", "arrival_time_utc")) -> DataFrame:
    """One row per ``message_id``: the copy that comes first by ``order_by``.

    Implemented as a ``min_by`` aggregate, so copies are combined map-side
    before the shuffle; a message delivered very many times never lands whole
    in one task.
    """
    columns = df.columns
    picked = df.groupBy("message_id").agg(
        F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_first"))
    return picked.select([F.col(f"_first.{c}").alias(c) for c in columns])


def new_messages(incoming: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Messages of ``incoming`` whose id is not among ``existing_ids``, one row each."""
    ids = existing_ids.select("message_id")
    return first_per_message(incoming).join(ids, "message_id", "left_anti").select(*incoming.columns)


# --------------------------------------------------------------------------- filters

def recent_readings(df: DataFrame, as_of, lookback: str = "3 hours") -> DataFrame:
    """Readings measured strictly after ``as_of - lookback``; no upper bound.

    On a table partitioned by ``measurement_date`` the same bound is also put
    on the partition column, so only the days it can touch are read.
    """
    since = timestamp_literal(as_of) - interval(lookback)
    recent = df.where(F.col("measurement_time_utc") > since)
    if "measurement_date" in df.columns:
        recent = recent.where(F.col("measurement_date") >= F.to_date(since))
    return recent


def drop_stale(df: DataFrame, max_age: str = "3 hours") -> DataFrame:
    """Readings strictly under ``max_age`` old when they arrive."""
    return df.where(F.col("measurement_time_utc") > F.col("arrival_time_utc") - interval(max_age))


# --------------------------------------------------------------------------- city aggregates

def current_air_quality(readings: DataFrame, as_of, lookback: str = "3 hours",
                        deduplicate: bool = True) -> DataFrame:
    """Mean of each pollutant per (parameter, city, unit) over ``lookback`` before ``as_of``.

    With ``deduplicate`` each message counts once: the ids measured in the time
    span are found first, and only copies of those are compared, so older
    history is scanned but not shuffled.  A table already unique on
    ``message_id`` (as the ingestion job keeps it) may pass ``False``; then the
    time filter reaches the Parquet scan.
    """
    measured = ["measurement_time_utc", *CITY_KEYS, "latitude", "longitude", "parameter_value"]
    if "measurement_date" in readings.columns and not deduplicate:
        measured.append("measurement_date")
    if deduplicate:
        wanted = broadcast_if_small(
            recent_readings(readings, as_of, lookback).select(F.col("message_id").alias("_id")).distinct())
        copies = readings.join(wanted, F.col("message_id").eqNullSafe(F.col("_id")), "left_semi")
        rows = first_per_message(copies.select(
            "message_id", "message_send_time_utc", "arrival_time_utc", *measured))
    else:
        rows = readings.select(*measured)
    recent = recent_readings(rows, as_of, lookback)
    return (recent.groupBy(*CITY_KEYS).agg(*city_measures())
            .withColumn("evaluation_time_utc", timestamp_literal(as_of))
            .select(CITY_AGGREGATE_COLUMNS))


def hourly_city_means(readings: DataFrame) -> DataFrame:
    """Hourly means per (parameter, city, unit) by measurement hour, each message once."""
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc",
        *CITY_KEYS, "latitude", "longitude", "parameter_value"))
    hours = (rows.where(F.col("measurement_time_utc").isNotNull())
             .withColumn("window_start", F.date_trunc("hour", "measurement_time_utc")))
    return (hours.groupBy("window_start", *CITY_KEYS).agg(*city_measures())
            .select("window_start", (F.col("window_start") + interval("1 hour")).alias("window_end"),
                    "parameter_name", "city", "latitude", "longitude", "parameter_value",
                    "parameter_unit", "num_measurements"))


def sliding_air_quality(readings: DataFrame, size: str = "3 hours", slide: str = "5 minutes",
                        max_age: str = "3 hours") -> DataFrame:
    """Sliding-window city means on arrival time, each window's end as its evaluation time.

    Fresh readings (``drop_stale``) fall in every window whose half-open span
    holds their arrival.  Nothing is copied 36 times:

    1. readings are summed per key and slide-long pane (mergeable partials);
    2. a window's content only changes at ends where a pane enters (pane + 1)
       or leaves (pane + size/slide + 1); for those ends the window's sums are
       taken over the panes in its span with a bounded range frame (summed
       afresh each time, never by subtraction);
    3. each such end's result holds until the next change point, so it is
       written out for every end in between.

    Per key the window step sees at most a few rows per slot of the covered
    time span, however many readings the key has.
    """
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole number of slides")
    spread = size_us // slide_us
    fresh = drop_stale(readings, max_age)
    panes = (fresh.withColumn("_slot", F.floor(F.unix_micros("arrival_time_utc") / F.lit(slide_us)))
             .groupBy(*CITY_KEYS, "_slot").agg(*city_partials()))
    partial_names = [c for c in panes.columns if c not in (*CITY_KEYS, "_slot")]
    changes = (panes.select(*CITY_KEYS, F.explode(F.array(F.col("_slot") + 1, F.col("_slot") + spread + 1))
                            .alias("_slot"))
               .distinct()
               .select(*CITY_KEYS, "_slot", *[F.lit(None).cast(panes.schema[c].dataType).alias(c)
                                               for c in partial_names], F.lit(True).alias("_end")))
    events = panes.withColumn("_end", F.lit(False)).unionByName(changes)
    span = Window.partitionBy(*CITY_KEYS).orderBy("_slot").rangeBetween(-spread, -1)
    summed = events.select(
        *CITY_KEYS, "_slot", "_end",
        *[F.sum(c).over(span).alias(c) for c in partial_names])
    ends = summed.where(F.col("_end"))
    following = Window.partitionBy(*CITY_KEYS).orderBy("_slot")
    stretches = ends.withColumn("_next", F.lead("_slot").over(following)).where(F.col("rows_n") > 0)
    windows = stretches.withColumn(
        "_end_slot", F.explode(F.sequence(F.col("_slot"), F.coalesce(F.col("_next") - 1, F.col("_slot")))))
    return (windows.select(*CITY_KEYS, *finish_city_partials(),
                           F.timestamp_micros(F.col("_end_slot") * F.lit(slide_us)).alias("evaluation_time_utc"))
            .select(CITY_AGGREGATE_COLUMNS))


def backfill_city_snapshots(readings: DataFrame, lookback: str = "3 hours",
                            period: str = "5 minutes") -> DataFrame:
    """The snapshot a periodic refresh would have produced at every refresh time.

    Refresh times are whole multiples of ``period`` from the earliest to the
    latest send time (both rounded up).  At time ``t`` the refresh sees the
    readings sent by ``t``; of a message's copies sent by ``t`` the first one
    by send time is always the message's overall first copy, so messages are
    de-duplicated once.  A reading then belongs to every refresh time from its
    rounded-up send time to the last time before ``measurement + lookback``;
    readings sharing a key and both bounds are summed together before they
    are spread over their refresh times.
    """
    step = interval_micros(period)
    look = interval_micros(lookback)
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc",
        *CITY_KEYS, "latitude", "longitude", "parameter_value"))
    send_us = F.unix_micros("message_send_time_utc")
    bounds = readings.agg(F.max(send_us).alias("hi")).first()
    if bounds is None or bounds["hi"] is None:
        last_slot = None
    else:
        last_slot = -(-bounds["hi"] // step)
    first_slot = F.ceil(send_us / F.lit(step))
    end_slot = F.floor((F.unix_micros("measurement_time_utc") + F.lit(look - 1)) / F.lit(step))
    if last_slot is not None:
        end_slot = F.least(end_slot, F.lit(last_slot))
    ranged = (rows.where(F.col("measurement_time_utc").isNotNull())
              .withColumn("_from", first_slot).withColumn("_to", end_slot)
              .where(F.col("_from") <= F.col("_to")))
    grouped = ranged.groupBy(*CITY_KEYS, "_from", "_to").agg(*city_partials())
    spread_out = grouped.withColumn("_slot", F.explode(F.sequence("_from", "_to")))
    return (spread_out.groupBy(*CITY_KEYS, "_slot").agg(*merge_city_partials())
            .select(*CITY_KEYS, *finish_city_partials(),
                    F.timestamp_micros(F.col("_slot") * F.lit(step)).alias("evaluation_time_utc"))
            .select(CITY_AGGREGATE_COLUMNS))


def approx_value_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per (parameter, city, unit), each message once.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group
    is combined map-side; its rank error is at most ``1 / accuracy`` of the
    group's size.
    """
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", *CITY_KEYS, "parameter_value"))
    values = rows.where(F.col("parameter_value").isNotNull() & ~F.isnan("parameter_value"))
    quantiles = F.percentile_approx("parameter_value", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (values.groupBy(*CITY_KEYS)
            .agg(F.count(F.lit(1)).alias("num_values"), quantiles.alias("_q"))
            .select(*CITY_KEYS, "num_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


# --------------------------------------------------------------------------- quality reports

def failed_sample_share(readings: DataFrame) -> DataFrame:
    """Per station: readings, sentinel values, missing values and the failed share."""
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "location", "parameter_value"))
    value = F.col("parameter_value")
    return (rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("num_readings"),
        F.count_if(value == F.lit(SENTINEL)).alias("num_sentinel"),
        F.count_if(value.isNull() | F.isnan(value)).alias("num_missing"))
        .withColumn("failed_share",
                    (F.col("num_sentinel") + F.col("num_missing")) / F.col("num_readings")))


def stale_share_by_network(readings: DataFrame, max_age: str = "3 hours") -> DataFrame:
    """Per source network: delivered rows, rows too old on arrival, future-dated rows."""
    stale = F.col("measurement_time_utc") <= F.col("arrival_time_utc") - interval(max_age)
    future = F.col("measurement_time_utc") > F.col("message_send_time_utc")
    return (readings.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(stale).alias("num_stale"),
        F.count_if(future).alias("num_future"))
        .withColumn("stale_share", F.col("num_stale") / F.col("num_rows")))


def redelivery_report(readings: DataFrame) -> DataFrame:
    """Per arrival day: delivered rows, first deliveries and repeats.

    First deliveries are found with one ``min`` per message, which combines
    map-side; both sides of the final join are one row per day.
    """
    arrival_date = F.to_date("arrival_time_utc")
    per_day = readings.groupBy(arrival_date.alias("arrival_date")).agg(F.count(F.lit(1)).alias("num_rows"))
    firsts = (readings.groupBy("message_id").agg(F.min("arrival_time_utc").alias("_first"))
              .groupBy(F.to_date("_first").alias("arrival_date")).agg(F.count(F.lit(1)).alias("num_messages")))
    return (per_day.join(firsts, "arrival_date", "left")
            .select("arrival_date", "num_rows",
                    F.coalesce("num_messages", F.lit(0)).cast("bigint").alias("num_messages"))
            .withColumn("num_repeats", F.col("num_rows") - F.col("num_messages")))


def station_activity(readings: DataFrame) -> DataFrame:
    """Per station: first and last measurement, readings and distinct pollutants."""
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "location",
        "measurement_time_utc", "parameter_name"))
    return rows.groupBy("location").agg(
        F.min("measurement_time_utc").alias("first_measurement_utc"),
        F.max("measurement_time_utc").alias("last_measurement_utc"),
        F.count(F.lit(1)).alias("num_readings"),
        F.count_distinct("parameter_name").alias("num_parameters"))


# --------------------------------------------------------------------------- ordering

ROWS_PER_SLICE = 1_000_000


def _leading_value(df: DataFrame, column: str) -> Column:
    """The leading order column as an order-preserving double (timestamps as epoch microseconds)."""
    if dict(df.dtypes)[column].startswith("timestamp"):
        value = F.unix_micros(F.col(column))
    else:
        value = F.col(column)
    return F.coalesce(value.cast("double"), F.lit(float("-inf")))


def slice_count(total: int, limit: int | None = None) -> int:
    """About ``ROWS_PER_SLICE`` rows per slice, at least one slice."""
    wanted = max(1, -(-total // ROWS_PER_SLICE))
    return min(wanted, limit) if limit else wanted


def range_slices(df: DataFrame, order_by: tuple[str, ...], num_slices: int,
                 sample_size: int = 200_000, seed: int = 17) -> DataFrame:
    """``df`` with ``_slice``: a deterministic slice number that grows with ``order_by``.

    Cut points of the leading order column come from a bounded random sample
    (at most about ``sample_size`` values) taken once on the driver; each row
    then finds its slice by binary search (``Bucketizer``).  Rows sharing a
    leading value share a slice, so ordering on the full key within a slice
    gives the global order.  Nulls sort first and land in the first slice.
    """
    keyed = df.withColumn("_lead", _leading_value(df, order_by[0]))
    if num_slices <= 1:
        return keyed.withColumn("_slice", F.lit(0)).drop("_lead")
    total = df.count()
    fraction = min(1.0, sample_size / max(total, 1))
    values = sorted(r[0] for r in keyed.select("_lead").sample(False, fraction, seed).collect())
    cuts = sorted({values[(i * len(values)) // num_slices] for i in range(1, num_slices)} if values else set())
    cuts = [c for c in cuts if c != float("-inf")]
    if not cuts:
        return keyed.withColumn("_slice", F.lit(0)).drop("_lead")
    splits = [float("-inf"), *cuts, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket").transform(keyed)
    return bucketed.withColumn("_slice", F.col("_bucket").cast("int")).drop("_lead", "_bucket")


def assign_row_ids(df: DataFrame, order_by: tuple[str, ...] = ("arrival_time_utc", "message_id"),
                   start: int = 0, num_slices: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start``) without gaps in ``order_by`` order.

    No global window: rows are cut into ordered slices at sampled cut points
    (about a million rows each), numbered within their slice, and shifted by
    the sizes of the slices before them.  The slice counts are one row per
    slice; every step is a pure function of the data, so lost tasks
    recompute the same numbers.
    """
    n = num_slices or slice_count(df.count())
    sliced = range_slices(df, order_by, n)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*[F.col(c) for c in order_by])))
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_slice",
        (F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    numbered = local.join(F.broadcast(offsets), "_slice")
    return numbered.select(
        *df.columns,
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + F.lit(start)).cast("bigint").alias("row"))


def preview(df: DataFrame, n: int = 6, order_by: tuple[str, ...] = ("arrival_time_utc", "message_id")) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def first_per_location(readings: DataFrame,
                       order_by: tuple[str, ...] = ("arrival_time_utc", "message_id")) -> DataFrame:
    """The first reading of each station by ``order_by``, combined map-side."""
    columns = readings.columns
    picked = readings.groupBy("location").agg(
        F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_first"))
    return picked.select([F.col(f"_first.{c}").alias(c) for c in columns])



def station_uptime(readings: DataFrame, slot: str = "5 minutes") -> DataFrame:
    """Per station and measurement day: valid readings, active slots and the uptime share.

    A slot (``slot`` long, aligned to UTC) is active when the station has at
    least one valid reading measured in it: a value that is present, not NaN
    and not the -99.99 placeholder.  Each message counts once.
    """
    slot_us = interval_micros(slot)
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "location", "measurement_time_utc",
        "parameter_value"))
    value = F.col("parameter_value")
    valid = rows.where(value.isNotNull() & ~F.isnan(value) & (value != F.lit(SENTINEL))
                       & F.col("measurement_time_utc").isNotNull())
    slots_per_day = (24 * 3600 * 1_000_000) // slot_us
    return (valid.groupBy("location", F.to_date("measurement_time_utc").alias("measurement_date"))
            .agg(F.count(F.lit(1)).alias("num_readings"),
                 F.count_distinct(F.floor(F.unix_micros("measurement_time_utc") / F.lit(slot_us)))
                 .alias("active_slots"))
            .withColumn("uptime_share", F.col("active_slots") / F.lit(float(slots_per_day))))
