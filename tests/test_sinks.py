"""Snapshots, keyed store, history and CSV round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.schemas import READING_STREAM

SMALL = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_union_results_by_name(spark):
    from airlens.sources.api_results import union_results
    a = spark.createDataFrame([(1, "x")], "id long, city string")
    b = spark.createDataFrame([("y", 2, 3.5)], "city string, id long, extra double")
    rows = sorted(union_results(a, b, a).collect(), key=lambda r: (r.id, r.city))
    assert [(r.id, r.city, r.extra) for r in rows] == [(1, "x", None), (1, "x", None), (2, "y", 3.5)]


def test_published_records_parse_back_to_the_readings(spark, small_dir):
    from airlens.plans.readings import publish_readings
    from airlens.schemas import READING_COLUMNS, READING_STREAM
    from airlens.sources.tables import read_readings
    fields = T.StructType([f for f in READING_STREAM.fields if f.name in READING_COLUMNS])
    records = publish_readings(spark, small_dir)
    parsed = records.select(F.from_json("value", fields, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r"),
                            "key").select("r.*", "key")
    original = read_readings(spark, small_dir).withColumn(
        "parameter_value", F.when(~F.isnan("parameter_value"), F.col("parameter_value")))
    want = original.select(*READING_COLUMNS).exceptAll(parsed.select(*READING_COLUMNS))
    assert want.count() == 0 and records.count() == original.count()
    keys = parsed.where(F.col("parameter_name").isNotNull() & F.col("city").isNotNull())
    assert keys.where(F.col("key") != F.concat("parameter_name", F.lit("|"), "city")).count() == 0


def test_refresh_replaces_the_stored_snapshot(spark, small_dir, scratch_dir):
    from airlens.plans.readings import refresh_snapshot
    from airlens.sources.tables import read_readings
    readings = read_readings(spark, small_dir)
    target = f"{scratch_dir}/city"
    first = refresh_snapshot(readings, "2025-03-20 12:00:00", target).count()
    assert first > 0
    # A refresh whose window holds no readings publishes an empty snapshot.
    assert refresh_snapshot(readings, "2030-01-01 00:00:00", target).count() == 0
    assert refresh_snapshot(readings, "2025-03-20 12:05:00", target).count() > 0
