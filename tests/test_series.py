"""Catalog parsing, band classification and sample handling on made-up documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators import series as ops
from airlens.schemas import SERIES_DETAILS, SERIES_LISTING, SERIES_METADATA, SERIES_VALUES
from airlens.sources.series import read_series_catalog, read_series_samples

FETCHED = dt.datetime(2024, 1, 1, 12, 0, 0)


def doc(series_id, bands=..., label="42X001 - Town", coords=(4.1234565, 50.5, "NaN")):
    """A made-up catalog detail document."""
    body = {"id": series_id, "label": f"Ozone - {label}", "uom": "ug",
            "station": {"properties": {"id": 7, "label": label},
                        "geometry": {"coordinates": list(coords)}},
            "parameters": {"phenomenon": {"label": "Ozone"}}}
    if bands is not ...:
        body["statusIntervals"] = bands
    return json.dumps(body)


def catalog(spark, docs, listed):
    details = spark.createDataFrame([(i, FETCHED, b) for i, b in docs], SERIES_DETAILS)
    listing = spark.createDataFrame([(i, "x") for i in listed], SERIES_LISTING)
    return read_series_catalog(listing, details)


def test_bands_default_empty_null_and_bounds(spark):
    docs = [
        ("1", doc("1", [{"lower": 0, "upper": "10.0", "color": "green"},
                        {"lower": "10", "upper": "NaN", "color": "red"}])),
        ("2", doc("2")),
        ("3", doc("3", [])),
        ("4", doc("4", None)),
        ("9", doc("9")),
    ]
    cat = catalog(spark, docs, ["1", "2", "3", "4", "5"])
    bands = {(r.series_id, r.band_index): r for r in ops.explode_reference_bands(cat).collect()}
    assert bands[(1, 0)].reference_value_lower == 0.0 and bands[(1, 0)].reference_value_upper == 10.0
    assert bands[(1, 1)].reference_value_upper is None
    assert bands[(2, 0)].reference_color == "#888888" and bands[(2, 0)].reference_value_lower is None
    assert bands[(4, 0)].reference_color == "#888888"
    assert not any(k[0] == 3 for k in bands)
    assert not any(k[0] == 9 for k in bands)
    flat = {r.series_id: r for r in ops.flatten_series_metadata(cat).collect()}
    assert flat[1].num_bands == 2 and flat[2].num_bands == 1 and flat[3].num_bands == 0
    assert str(flat[1].longitude) == "4.123457" and str(flat[1].latitude) == "50.500000"


def test_catalog_mismatches(spark):
    details = spark.createDataFrame([("1", FETCHED, "{}"), ("1", FETCHED, "{}"), ("9", FETCHED, "{}")],
                                    SERIES_DETAILS)
    listing = spark.createDataFrame([("1", "a"), ("2", "b")], SERIES_LISTING)
    got = {(r.id, r.issue) for r in ops.catalog_mismatches(listing, details).collect()}
    assert got == {("2", "listed_only"), ("9", "detail_only")}


def _meta(spark, rows):
    full = [(sid, 1, "S - T", None, None, "Ozone", lo, hi, color) for sid, lo, hi, color in rows]
    return spark.createDataFrame(full, SERIES_METADATA)


MEANS = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
                      T.StructField("series_id", T.LongType()), T.StructField("parameter_value", T.DoubleType()),
                      T.StructField("num_measurements", T.IntegerType())])


def test_band_classification_cases(spark):
    meta = _meta(spark, [
        (1, 0.0, 10.0, "green"), (1, 10.0, 20.0, "yellow"),
        (2, 0.0, 10.0, "green"), (3, 0.0, 10.0, "green"), (4, 0.0, 10.0, "green"),
        (5, 0.0, 10.0, "green"), (5, 5.0, 15.0, "orange"),
        (6, None, None, "#888888"),
        (8, 5.0, None, "open"),
    ])
    means = spark.createDataFrame([
        (1, FETCHED, 1, 10.0, 2), (1, FETCHED, 2, 999.0, 1), (1, FETCHED, 3, 10.0, 1),
        (1, FETCHED, 4, -2.0, 2), (1, FETCHED, 5, 7.0, 1), (1, FETCHED, 6, 5.0, 1),
        (1, FETCHED, 7, 5.0, 1), (1, FETCHED, 8, 6.0, 1),
    ], MEANS)
    got = {}
    for r in ops.classify_bands(ops.enrich_series(means, meta)).collect():
        got.setdefault(r.series_id, []).append(r.reference_color)
    assert got[1] == ["yellow"]
    assert 2 not in got and 3 not in got and 4 not in got and 8 not in got
    assert sorted(got[5]) == ["green", "orange"]
    assert got[6] == ["#888888"]
    assert got[7] == [None]
    unmatched = {r.series_id for r in ops.unmatched_series_means(means, meta).collect()}
    assert unmatched == {2, 3, 4, 8}


def test_samples_span_validity_and_means(spark):
    payload = {"1": {"values": [{"timestamp": 1704096000000, "value": 5.0},     # 08:00, outside span
                                {"timestamp": 1704103200000, "value": 15.0},    # 10:00
                                {"timestamp": 1704106800000, "value": None},
                                {"timestamp": 1704110400000, "value": -99.99},  # 12:00, on the end
                                {"timestamp": 1704099600000, "value": 5.0}]},   # 09:00, on the start
               "2": {"values": []}, "x1": {"values": [{"timestamp": 1704103200000, "value": 1.0}]}}
    responses = spark.createDataFrame([(1, FETCHED, "PT3H/x", json.dumps(payload))], SERIES_VALUES)
    samples = read_series_samples(responses)
    assert samples.count() == 6
    assert samples.where("series_id is null").count() == 1
    kept = ops.valid_samples(ops.samples_in_timespan(samples))
    means = {r.series_id: r for r in ops.series_means(kept).collect()}
    assert means[1].parameter_value == pytest.approx(10.0) and means[1].num_measurements == 2


def test_sample_history_takes_latest_fetch(spark):
    older = {"1": {"values": [{"timestamp": 1704103200000, "value": 1.0}]}}
    newer = {"1": {"values": [{"timestamp": 1704103200000, "value": 2.0},
                              {"timestamp": 1704103200000, "value": 3.0}]}}
    responses = spark.createDataFrame([
        (1, FETCHED, "s", json.dumps(older)), (2, FETCHED + dt.timedelta(hours=1), "s", json.dumps(newer))],
        SERIES_VALUES)
    hist = ops.series_sample_history(read_series_samples(responses, with_position=True)).collect()
    assert len(hist) == 1 and hist[0].value == 3.0 and hist[0].response_id == 2


def test_unmatched_means_can_be_kept(spark):
    meta = _meta(spark, [(1, 0.0, 10.0, "green"), (1, 10.0, 20.0, "yellow"), (2, 0.0, 10.0, "green")])
    means = spark.createDataFrame([(1, FETCHED, 1, 25.0, 2), (1, FETCHED, 2, 5.0, 1)], MEANS)
    rows = ops.classify_bands(ops.enrich_series(means, meta), keep_unmatched=True).collect()
    got = sorted((r.series_id, r.reference_color, r.location_name) for r in rows)
    assert got == [(1, None, "S - T"), (2, "green", "S - T")]


def test_metadata_csv_uses_the_catalog_header(spark, small_dir, scratch_dir):
    import glob
    from airlens.plans.series import export_metadata_csv, metadata, read_metadata_csv
    path = f"{scratch_dir}/meta_csv"
    meta = metadata(spark, small_dir)
    export_metadata_csv(meta, path)
    for part in glob.glob(f"{path}/part-*.csv"):
        with open(part, encoding="utf-8") as handle:
            assert handle.readline().strip() == (
                "series-id,location-id,location-name,longitude,latitude,phenomenon,"
                "reference-value-lower,reference-value-upper,reference-value-color")
    assert sorted(map(tuple, read_metadata_csv(spark, path).collect())) == sorted(map(tuple, meta.collect()))


def _stored_fetches(spark, folder):
    """Made-up tables: four series, and three fetches an hour apart that hold a sample of each."""
    fetched = [FETCHED + dt.timedelta(hours=h) for h in range(3)]
    ids = [str(i) for i in range(1, 5)]
    bodies = [json.dumps({i: {"values": [{"timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
                                          "value": 1.5}]} for i in ids}) for at in fetched]
    tables = {
        "series_listing": spark.createDataFrame([(i, "x") for i in ids], SERIES_LISTING),
        "series_details": spark.createDataFrame([(i, FETCHED, doc(i)) for i in ids], SERIES_DETAILS),
        "series_values": spark.createDataFrame([(n, at, "PT3H/x", b) for n, (at, b) in enumerate(zip(fetched, bodies))],
                                               SERIES_VALUES),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_history_holds_one_file_per_fetch(spark, scratch_dir):
    from airlens.plans import series
    tables = _stored_fetches(spark, f"{scratch_dir}/tables")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history, _ = series.refresh_series_status_all(spark, tables, f"{scratch_dir}/status")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(history)
    assert stored.count() == 12
    assert stored.select(F.input_file_name()).distinct().count() == 3


def test_current_status_is_taken_from_the_history(spark, scratch_dir, monkeypatch):
    from airlens.plans import series
    parsed = []

    def read(responses):
        parsed.append(responses)
        return read_series_samples(responses)

    monkeypatch.setattr(series, "read_series_samples", read)
    tables = _stored_fetches(spark, f"{scratch_dir}/tables")
    current = series.current_series_status(spark, tables, f"{scratch_dir}/status").collect()
    assert len(parsed) == 1
    assert sorted(r.series_id for r in current) == [1, 2, 3, 4]
    assert {r.measurement_fetch_time_utc for r in current} == {FETCHED + dt.timedelta(hours=2)}
