"""Operators that set one source of air-quality data against another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.columns import nan_to_null
from airlens.operators.readings import (
    SENTINEL,
    backfill_city_snapshots,
    first_per_message,
    interval_micros,
    sliding_air_quality,
)
from airlens.schemas import CITY_KEYS
from airlens.sources.api_results import union_results

COVERAGE_KEYS = ["measurement_date", "country_code", "parameter_name", "source_type"]

# Spellings of the unit in which reference bands are given.
BAND_UNITS = ["µg/m³", "ug/m3"]

# Phenomenon names of the sensor catalog for each pollutant of the readings.
PHENOMENA = {
    "pm10": ["Particulate Matter < 10 µm"],
    "pm25": ["Particulate Matter < 2.5 µm"],
    "no2": ["Nitrogen dioxide"],
    "no": ["Nitrogen monoxide"],
    "o3": ["Ozone"],
    "so2": ["Sulphur dioxide"],
    "bc": ["Black Carbon"],
    "nh3": ["Amonia", "Ammonia"],
}


def _per_station(rows: DataFrame, measurements: str) -> DataFrame:
    """Measurements of each group and station; a busy station is summed up before the shuffle."""
    return rows.groupBy(*COVERAGE_KEYS, "location").agg(F.count("*").alias(measurements)).drop("location")


def feed_api_coverage(readings: DataFrame, results: DataFrame) -> DataFrame:
    """Stations and measurements that the reading feed and the measurement API deliver per day and group.

    A group is a date, country, pollutant and kind of source found on either
    side; nulls form groups.  Messages count once, and so do API results that
    were stored in several responses.  Readings without a station name count as
    one station.
    """
    feed = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc", "country_code",
        "parameter_name", "source_type", "location")).withColumn("measurement_date", F.to_date("measurement_time_utc"))
    kind = (F.when(F.col("sensorType") == "reference grade", "Government")
            .when(F.col("sensorType") == "low-cost sensor", "Community"))
    api = results.drop("response_id", "result_index").distinct().select(
        F.to_date("date_utc").alias("measurement_date"), F.col("country").alias("country_code"),
        F.col("parameter").alias("parameter_name"), kind.alias("source_type"), "location")
    both = union_results(_per_station(feed, "feed"), _per_station(api, "api"))
    return both.groupBy(*COVERAGE_KEYS).agg(
        F.count("feed").alias("feed_stations"), F.coalesce(F.sum("feed"), F.lit(0)).alias("feed_measurements"),
        F.count("api").alias("api_stations"), F.coalesce(F.sum("api"), F.lit(0)).alias("api_measurements"))


def pollutant_limits(metadata: DataFrame) -> DataFrame:
    """(parameter_name, reference_value_upper): the upper bound of the lowest band of each pollutant's phenomenon."""
    names = [(F.lit(label), F.lit(name)) for name, labels in PHENOMENA.items() for label in labels]
    pollutant = F.create_map(*[x for pair in names for x in pair])[F.col("parameter_name")]
    lower, upper = "reference_value_lower", "reference_value_upper"
    bands = metadata.where(F.col(lower).isNotNull() & F.col(upper).isNotNull()).select(
        pollutant.alias("parameter_name"), lower, upper).where("parameter_name IS NOT NULL")
    return bands.groupBy("parameter_name").agg(F.min(F.struct(lower, upper))[upper].alias(upper))


def exceedance_hours(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hours in which a city's mean of a pollutant lies above the lowest reference band.

    Readings in another unit than the bands, failed ones and repeated messages
    don't count.  A pollutant without a band has no limit and gives no rows.
    """
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc", "city", "parameter_name",
        "parameter_unit", "parameter_value"))
    value = F.col("parameter_value")
    valid = rows.where(F.col("parameter_unit").isin(BAND_UNITS) & value.isNotNull() & ~F.isnan(value) & (value != SENTINEL))
    hours = valid.groupBy(F.date_trunc("hour", "measurement_time_utc").alias("window_start"), "city", "parameter_name").agg(
        F.avg("parameter_value").alias("parameter_value"), F.count("*").cast("int").alias("num_measurements"))
    limits = F.broadcast(pollutant_limits(metadata))  # one row per pollutant
    return hours.join(limits, "parameter_name").where(F.round("parameter_value", 6) > F.col("reference_value_upper")).select(
        "window_start", "city", "parameter_name", "parameter_value", "num_measurements", "reference_value_upper")


def _refresh_slots(readings: DataFrame, step: int) -> tuple[int, int]:
    """First and last refresh time, in steps: the earliest and latest send time, rounded up."""
    sent = F.unix_micros("message_send_time_utc")
    low, high = readings.agg(F.min(sent), F.max(sent)).first()
    return (0, -1) if low is None else (-(-low // step), -(-high // step))


def snapshot_stream_agreement(readings: DataFrame, period: str = "5 minutes") -> DataFrame:
    """How far the periodic snapshots and the sliding windows of the stream report the same air quality.

    Results pair when city, pollutant, unit and time are equal, nulls
    included.  Windows that end at no refresh time are left out.
    """
    step = interval_micros(period)
    first, last = _refresh_slots(readings, step)
    keys = [*CITY_KEYS, "evaluation_time_utc"]
    at = F.unix_micros("evaluation_time_utc")
    windows = sliding_air_quality(readings).where(at.between(first * step, last * step) & (at % step == 0))
    both = union_results(
        backfill_city_snapshots(readings, period=period).select(*keys, F.col("parameter_value").alias("batch"), F.lit(1).alias("in_batch")),
        windows.select(*keys, F.col("parameter_value").alias("stream"), F.lit(1).alias("in_stream")))
    paired = both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("batch", "stream", "in_batch", "in_stream")])
    missing_stream, missing_batch = F.col("in_stream").isNull(), F.col("in_batch").isNull()
    return paired.groupBy(*CITY_KEYS).agg(
        F.count_if(~missing_stream & ~missing_batch).alias("num_both"), F.count_if(missing_stream).alias("num_batch_only"),
        F.count_if(missing_batch).alias("num_stream_only"),
        F.round(F.avg(F.abs(F.col("batch") - F.col("stream"))), 6).alias("mean_absolute_difference")).select(
        "parameter_name", "city", "parameter_unit", "num_both", "num_batch_only", "num_stream_only", "mean_absolute_difference")


def snapshot_hindsight(readings: DataFrame, lookback: str = "3 hours", period: str = "5 minutes") -> DataFrame:
    """How complete and how right each city's live snapshots were, judged by all readings that came in later.

    At each refresh time the readings measured in the ``lookback`` before it
    are compared with those of them that had been sent by then.  Readings that
    share a city, pollutant, unit and refresh times are summed up before they
    are spread over these times.
    """
    step, look = interval_micros(period), interval_micros(lookback)
    first, last = _refresh_slots(readings, step)
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc", *CITY_KEYS, "parameter_value"))
    measured, value = F.unix_micros("measurement_time_utc"), nan_to_null(F.col("parameter_value"))
    spans = rows.where(measured.isNotNull()).select(
        *CITY_KEYS, value.alias("value"), F.greatest(F.ceil(measured / step), F.lit(first)).alias("from"),
        F.least(F.floor((measured + look - 1) / step), F.lit(last)).alias("to"),
        F.ceil(F.unix_micros("message_send_time_utc") / step).alias("sent")).where("from <= to")
    # All times from the last one on at which a reading could be live are alike.
    spans = spans.withColumn("sent", F.coalesce(F.least(F.greatest("sent", "from"), F.col("to") + 1), F.col("to") + 1))
    sums = spans.groupBy(*CITY_KEYS, "from", "to", "sent").agg(
        F.count("*").alias("n"), F.count("value").alias("value_n"), F.sum("value").alias("value_sum"))
    spread = sums.withColumn("slot", F.explode(F.sequence("from", "to")))
    live = F.col("slot") >= F.col("sent")
    at = spread.groupBy(*CITY_KEYS, "slot").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(live, F.col("n"))), F.lit(0)).alias("live_n"),
        F.try_divide(F.sum("value_sum"), F.sum("value_n")).alias("mean"),
        F.try_divide(F.sum(F.when(live, F.col("value_sum"))), F.sum(F.when(live, F.col("value_n")))).alias("live_mean"))
    return at.groupBy(*CITY_KEYS).agg(
        F.count("*").alias("num_snapshots"), F.count_if(F.col("live_n") == 0).alias("num_missed"),
        F.avg(F.col("live_n") / F.col("n")).alias("mean_completeness"),
        F.round(F.avg(F.abs(F.col("live_mean") - F.col("mean"))), 6).alias("mean_absolute_difference")).select(
        "parameter_name", "city", "parameter_unit", "num_snapshots", "num_missed", "mean_completeness", "mean_absolute_difference")


def network_bias_trend(readings: DataFrame, parameters=("pm25", "pm10"), cells_per_degree: int = 20) -> DataFrame:
    """Each community network's line against nearby government stations, fitted week by week, to see sensors drift.

    A community station's hourly mean is paired with the mean of the
    government stations in its own and the eight neighbouring cells.  Messages
    count once; failed readings and weeks without two different community
    means are left out.
    """
    value, place = F.col("parameter_value"), ["lat", "lon"]
    rows = first_per_message(readings.select(
        "message_id", "message_send_time_utc", "arrival_time_utc", "measurement_time_utc", "source_type", "source_name",
        "location", "latitude", "longitude", "parameter_name", "parameter_unit", "parameter_value"))
    usable = rows.where(
        F.col("parameter_name").isin(*parameters) & F.col("parameter_unit").isin(BAND_UNITS) & F.col("location").isNotNull()
        & value.isNotNull() & ~F.isnan(value) & (value != SENTINEL) & F.col("measurement_time_utc").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "source_type", "source_name", "location", "parameter_name", "parameter_value",
        F.date_trunc("hour", "measurement_time_utc").alias("hour"),
        F.floor(F.col("latitude") * cells_per_degree).cast("long").alias("lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("long").alias("lon"))
    cell = ["parameter_name", "hour", *place]
    community = usable.where("source_type = 'Community' AND source_name IS NOT NULL").groupBy(
        "source_name", "location", *cell).agg(F.avg(value).alias("x"))
    stations = usable.where("source_type = 'Government'").groupBy("location", *cell).agg(F.avg(value).alias("mean"))
    around = F.array(*map(F.lit, (-1, 0, 1)))
    reference = (stations.groupBy(*cell).agg(F.sum("mean").alias("total"), F.count("*").alias("n"))
                 .withColumn("north", F.explode(around)).withColumn("east", F.explode(around))
                 .withColumns({"lat": F.col("lat") + F.col("north"), "lon": F.col("lon") + F.col("east")})
                 .groupBy(*cell).agg((F.sum("total") / F.sum("n")).alias("y")))
    weeks = community.join(reference, cell).groupBy(
        "source_name", "parameter_name", F.to_date(F.date_trunc("week", "hour")).alias("week_start"))
    return weeks.agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.count("*").alias("num_pairs"), (F.min("x") < F.max("x")).alias("differ")).where("differ").drop("differ")
