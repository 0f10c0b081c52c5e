"""Sensor-series status: metadata, reference bands, three-hour means and classes.

Metadata is one row per (series, reference band).  A series mean joins all of
its bands and keeps the rows whose band holds it, so a mean outside every band
vanishes and overlapping bands give several rows.  The metadata is a fixed
catalog (hundreds of series), far smaller than the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.columns import nan_to_null, to_coordinate
from airlens.functions.joins import broadcast_if_small
from airlens.schemas import SERIES_DOCUMENT, SERIES_METADATA_COLUMNS, SERIES_STATUS_COLUMNS

SENTINELS = (-99.99,)
DEFAULT_BAND_COLOR = "#888888"


def _bound(text: Column) -> Column:
    """A band bound from a number or numeric text; NaN and other text give null."""
    return nan_to_null(text.try_cast("double"))


def parse_documents(catalog: DataFrame) -> DataFrame:
    """Series-level fields of each catalog document plus its raw band list."""
    doc = F.from_json("body", SERIES_DOCUMENT)
    parsed = catalog.select(F.col("id"), doc.alias("_doc"))
    coordinates = F.col("_doc.station.geometry.coordinates")
    return parsed.select(
        F.col("id").try_cast("bigint").alias("series_id"),
        F.col("_doc.station.properties.id").try_cast("bigint").alias("location_id"),
        F.col("_doc.station.properties.label").alias("location_name"),
        to_coordinate(F.get(coordinates, 1), "latitude").alias("latitude"),
        to_coordinate(F.get(coordinates, 0), "longitude").alias("longitude"),
        F.col("_doc.parameters.phenomenon.label").alias("parameter_name"),
        F.col("_doc.statusIntervals").alias("_bands"),
    )


def flatten_series_metadata(catalog: DataFrame) -> DataFrame:
    """One row per document: series, station, coordinates, phenomenon and band count."""
    docs = parse_documents(catalog)
    return docs.select(
        "series_id", "location_id", "location_name", "latitude", "longitude", "parameter_name",
        F.when(F.col("_bands").isNull(), 1).otherwise(F.size("_bands")).cast("int").alias("num_bands"))


def _bands_or_default() -> Column:
    default = F.array(F.struct(
        F.lit(None).cast("string").alias("lower"), F.lit(None).cast("string").alias("upper"),
        F.lit(None).cast("string").alias("name"), F.lit(DEFAULT_BAND_COLOR).alias("color")))
    return F.coalesce(F.col("_bands"), default)


def explode_reference_bands(catalog: DataFrame) -> DataFrame:
    """One row per reference band of each document, in list order.

    A document without a band list (or with a null one) gets a single grey
    band with no bounds; an empty list gives no band.
    """
    docs = parse_documents(catalog)
    return docs.select("series_id", F.posexplode(_bands_or_default()).alias("band_index", "_band")).select(
        "series_id", F.col("band_index").cast("int").alias("band_index"),
        _bound(F.col("_band.lower")).alias("reference_value_lower"),
        _bound(F.col("_band.upper")).alias("reference_value_upper"),
        F.col("_band.color").alias("reference_color"))


def build_series_metadata(catalog: DataFrame) -> DataFrame:
    """The metadata table: one row per (series, band) with the series' columns."""
    docs = parse_documents(catalog)
    return docs.select("*", F.explode(_bands_or_default()).alias("_band")).select(
        "series_id", "location_id", "location_name", "latitude", "longitude", "parameter_name",
        _bound(F.col("_band.lower")).alias("reference_value_lower"),
        _bound(F.col("_band.upper")).alias("reference_value_upper"),
        F.col("_band.color").alias("reference_color"))


def distinct_series(metadata: DataFrame) -> DataFrame:
    """Series ids of the one-row-per-band metadata, once each."""
    return metadata.select("series_id").distinct()


def catalog_mismatches(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed series with no detail document, and documents of unlisted series."""
    listed = listing.select("id")
    documented = details.select("id").distinct()
    listed_only = listed.join(documented, "id", "left_anti").select("id", F.lit("listed_only").alias("issue"))
    detail_only = documented.join(listed, "id", "left_anti").select("id", F.lit("detail_only").alias("issue"))
    return listed_only.unionByName(detail_only)


# --------------------------------------------------------------------------- samples

def restrict_to_known_series(samples: DataFrame, metadata: DataFrame) -> DataFrame:
    """Samples of series present in the metadata (semi-join on the distinct ids)."""
    ids = broadcast_if_small(distinct_series(metadata))
    return samples.join(ids, "series_id", "left_semi").select(*samples.columns)


def samples_in_timespan(samples: DataFrame, span: str = "3 hours") -> DataFrame:
    """Samples within the closed span that ends at their response's fetch time."""
    start = F.col("fetched_at") - F.expr(f"INTERVAL {span}")
    return samples.where((F.col("sample_time") >= start) & (F.col("sample_time") <= F.col("fetched_at")))


def valid_samples(samples: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """Drop missing samples and placeholder values; zero and other negatives stay."""
    value = F.col("value")
    return samples.where(value.isNotNull() & ~value.isin(*[float(s) for s in sentinels]))


def series_means(samples: DataFrame) -> DataFrame:
    """Mean and count of samples per (response, series)."""
    return samples.groupBy("response_id", "fetched_at", "series_id").agg(
        F.avg("value").alias("parameter_value"), F.count("value").cast("int").alias("num_measurements"))


def status_samples(samples: DataFrame, metadata: DataFrame, span: str = "3 hours") -> DataFrame:
    """Samples that count towards a status: known series, inside the span, valid."""
    return valid_samples(samples_in_timespan(restrict_to_known_series(samples, metadata), span))


def enrich_series(means: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each mean joined to every band of its series; unknown series keep null metadata."""
    meta = broadcast_if_small(metadata.select(*SERIES_METADATA_COLUMNS))
    return means.join(meta, "series_id", "left").select(
        "response_id", "fetched_at", "series_id", "parameter_value", "num_measurements",
        *[c for c in SERIES_METADATA_COLUMNS if c != "series_id"])


def band_holds_mean() -> Column:
    """A band holds a mean if it has no lower bound, or lower <= mean < upper."""
    lower, upper, mean = F.col("reference_value_lower"), F.col("reference_value_upper"), F.col("parameter_value")
    return lower.isNull() | ((lower <= mean) & (mean < upper))


def classify_bands(enriched: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Keep the rows whose band holds the mean.

    By default a mean outside every band of its series vanishes (which can
    hide the worst readings).  With ``keep_unmatched`` such a mean is kept
    once, with its series metadata and null band columns.
    """
    holds = F.coalesce(band_holds_mean(), F.lit(False))
    matched = enriched.where(holds)
    if not keep_unmatched:
        return matched
    keys = ["response_id", "series_id"]
    unmatched = (enriched.join(matched.select(*keys).distinct(), keys, "left_anti")
                 .dropDuplicates(keys)
                 .withColumn("reference_value_lower", F.lit(None).cast("double"))
                 .withColumn("reference_value_upper", F.lit(None).cast("double"))
                 .withColumn("reference_color", F.lit(None).cast("string"))
                 .select(*enriched.columns))
    return matched.unionByName(unmatched)


def status_changes(classified: DataFrame) -> DataFrame:
    """Runs in which a series stands in a band of another colour than in its last run before.

    ``classified`` holds the rows of ``classify_bands``; each response is a run,
    in order of fetch time, then id.  Where overlapping bands hold a mean, the
    highest one stands.  Runs without a row of the series are skipped, and its
    first run is no change.
    """
    band = F.struct("reference_value_lower", "reference_value_upper", "reference_color")
    runs = classified.groupBy("series_id", "response_id", "fetched_at").agg(F.max_by(
        F.struct("location_name", "parameter_name", "parameter_value", "reference_color"), band).alias("_s"))
    runs = runs.select("series_id", "response_id", "fetched_at", "_s.*")
    before = Window.partitionBy("series_id").orderBy("fetched_at", "response_id")
    last = F.lag(F.struct("fetched_at", "reference_color")).over(before)
    changed = runs.withColumn("_last", last).where(
        F.col("_last").isNotNull() & ~F.col("reference_color").eqNullSafe(F.col("_last.reference_color")))
    return changed.select(*runs.columns, F.col("_last.fetched_at").alias("previous_fetched_at"),
                          F.col("_last.reference_color").alias("previous_color"))


def unmatched_series_means(means: DataFrame, metadata: DataFrame) -> DataFrame:
    """Means of known series that no band of theirs holds."""
    known = means.join(distinct_series(metadata), "series_id", "left_semi").select(*means.columns)
    matched = classify_bands(enrich_series(known, metadata)).select("response_id", "series_id").distinct()
    return known.join(matched, ["response_id", "series_id"], "left_anti").select(*means.columns)


def to_status_rows(classified: DataFrame, *more: str) -> DataFrame:
    """Classified means in the status-table layout, stamped with their fetch time; ``more`` columns follow."""
    stamped = classified.withColumnRenamed("fetched_at", "measurement_fetch_time_utc")
    return stamped.select(*SERIES_STATUS_COLUMNS, *more)


def series_status(samples: DataFrame, metadata: DataFrame, span: str = "3 hours", more: tuple[str, ...] = ()) -> DataFrame:
    """Classified series means of every stored response, in the status layout; ``more`` columns follow."""
    means = series_means(status_samples(samples, metadata, span))
    return to_status_rows(classify_bands(enrich_series(means, metadata)), *more)


# --------------------------------------------------------------------------- history

def series_sample_history(samples_with_position: DataFrame) -> DataFrame:
    """One sample per (series, time) over all responses: the most recently fetched.

    Ties go to the greater response id, then the later place in the list.
    """
    known = samples_with_position.where(F.col("series_id").isNotNull())
    newest = known.groupBy("series_id", "sample_time").agg(F.max_by(
        F.struct("response_id", "value"), F.struct("fetched_at", "response_id", "position")).alias("_s"))
    return newest.select("series_id", "sample_time", F.col("_s.response_id").alias("response_id"),
                         F.col("_s.value").alias("value"))


def daily_series_means(history: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """Daily mean and count of valid samples per series."""
    valid = valid_samples(history, sentinels)
    return valid.groupBy("series_id", F.to_date("sample_time").alias("sample_date")).agg(
        F.avg("value").alias("parameter_value"), F.count("value").cast("int").alias("num_measurements"))


def band_summary(status_history: DataFrame) -> DataFrame:
    """Per fetch, phenomenon and band colour: distinct series and rows."""
    return status_history.groupBy("measurement_fetch_time_utc", "parameter_name", "reference_color").agg(
        F.count_distinct("series_id").alias("num_series"), F.count(F.lit(1)).alias("num_rows"))
