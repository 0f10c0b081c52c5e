"""Notification parsing, validation and idempotent ingestion on made-up batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airlens.operators import ingest
from airlens.plans.ingestion import destinations_under, ingest_batches, read_ingested, read_quarantine
from airlens.schemas import NOTIFICATION_BATCH
from airlens.sources.notifications import read_notifications

ATTRS = {"date_utc": "2024-01-01T09:59:00.5Z", "country": "BE", "location": "Aa - Street 1", "city": "Aa",
         "latitude": "50.1234565", "longitude": 4.5, "sourceType": "Government", "sourceName": "net",
         "parameter": "pm25", "unit": "µg/m³", "value": 12.20}


def body(message_id, sent="2024-01-01T10:00:00.9Z", **changes):
    """A made-up notification body; ``changes`` replace or (with None) drop attributes."""
    attrs = dict(ATTRS)
    for key, value in changes.items():
        if value is None:
            attrs.pop(key)
        else:
            attrs[key] = value
    return json.dumps({"MessageId": message_id, "Timestamp": sent,
                       "MessageAttributes": {k: {"Type": "String", "Value": v} for k, v in attrs.items()}})


def batches(spark, *batch_bodies, start=1):
    rows = [(start + i, dt.datetime(2024, 1, 1, 10, i), [(b,) for b in bodies])
            for i, bodies in enumerate(batch_bodies)]
    return spark.createDataFrame(rows, NOTIFICATION_BATCH)


def test_time_parsing(spark):
    cases = {"a": "2024-01-01T10:00:00.9Z", "b": "2024-01-01T10:00:00.999999Z", "c": "2024-01-01T10:00:00Z",
             "d": "2024-01-01T10:00:00.000+01:00", "e": "2024-01-01T10:00:00.1234567Z"}
    df = batches(spark, [body(k, sent=v) for k, v in cases.items()])
    flat = {r.message_id: r.message_send_time_utc for r in ingest.normalize_readings(read_notifications(df)).collect()}
    assert flat["a"] == dt.datetime(2024, 1, 1, 10, 0, 0) and flat["b"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert flat["c"] is None and flat["d"] is None and flat["e"] is None


def test_numbers_keep_written_digits_and_round_coordinates(spark):
    text = body("a").replace('"Value": 12.2}', '"Value": 12.20}')
    assert '"Value": 12.20}' in text
    df = batches(spark, [text])
    row = read_notifications(df).collect()[0]
    assert row.attributes["value"] == "12.20" and row.attributes["latitude"] == "50.1234565"
    flat = ingest.normalize_readings(read_notifications(df)).collect()[0]
    assert str(flat.latitude) == "50.123457" and flat.parameter_value == 12.2


def test_reject_reasons_in_order(spark):
    df = batches(spark, [
        body("ok"), '{"MessageId": "broken"', body("miss", city=None), body("time", sent="2024-01-01T10:00:00Z"),
        body("val", value="n/a"), body("nan", value="NaN"), body("coord", latitude="123.5"),
        body("len", country="BEL"), body("long", location="x" * 256), body("comma", value="12,5"),
    ])
    got = {r.message_id: r.reject_reason for r in ingest.validate_readings(read_notifications(df)).collect()}
    assert got["ok"] is None
    assert got[None] == "malformed_json"
    assert got["miss"] == "missing_attribute" and got["time"] == "bad_time"
    assert got["val"] == "bad_value" and got["nan"] == "bad_value" and got["comma"] == "bad_value"
    assert got["coord"] == "bad_coordinates" and got["len"] == "bad_length" and got["long"] == "bad_length"


def test_ingest_dedupes_numbers_and_replays_idempotently(spark, scratch_dir):
    first = batches(spark, [body("a"), body("b"), body("bad", value="x")], [body("a"), body("c")])
    dest = destinations_under(scratch_dir)
    ingest_batches(first, dest)
    table = sorted((r.row, r.message_id) for r in read_ingested(spark, dest).collect())
    assert table == [(1, "a"), (2, "b"), (3, "c")]
    assert read_quarantine(spark, dest).count() == 1
    ingest_batches(first, dest)
    assert read_ingested(spark, dest).count() == 3 and read_quarantine(spark, dest).count() == 1
    assert spark.read.json(dest.records).count() == 3
    later = batches(spark, [body("c"), body("d")], start=10)
    ingest_batches(later, dest)
    table = sorted((r.row, r.message_id) for r in read_ingested(spark, dest).collect())
    assert table[-1] == (4, "d") and len(table) == 4
    records = spark.read.json(dest.records)
    assert records.count() == 4 and records.where("timestamp IS NULL").count() == 0


def test_destinations_switch_independently(spark, scratch_dir):
    dest = destinations_under(scratch_dir, write_table=False, publish=True)
    df = batches(spark, [body("a"), body("b")])
    ingest_batches(df, dest)
    ingest_batches(df, dest)
    assert spark.read.json(dest.records).count() == 2
    assert read_ingested(spark, dest).count() == 0


def test_quarantine_and_accepted_cover_all_records(spark, small_dir):
    from airlens.sources.tables import read_table
    judged = ingest.judge_notifications(read_notifications(read_table(spark, small_dir, "notifications")))
    total = judged.count()
    assert ingest.quarantined(judged).count() + ingest.accepted(judged).count() == total


def test_ingest_from_a_batch_file(spark, small_dir, scratch_dir):
    import os
    from airlens.plans.ingestion import ingest_path
    dest = destinations_under(scratch_dir)
    ingest_path(spark, os.path.join(small_dir, "notifications.parquet"), dest)
    first = read_ingested(spark, dest).count()
    ingest_path(spark, os.path.join(small_dir, "notifications.parquet"), dest)
    assert read_ingested(spark, dest).count() == first > 0


def test_snapshot_over_ingested_table_prunes_days(spark, small_dir, scratch_dir):
    from airlens.operators import readings as reading_ops
    from airlens.plans.ingestion import read_reading_table
    dest = destinations_under(scratch_dir)
    ingest_batches(read_table_batches(spark, small_dir), dest)
    table = read_reading_table(spark, dest.reading_table)
    snapshot = reading_ops.current_air_quality(table, "2025-03-20 12:00:00", deduplicate=False)
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(measurement_date" in plan
    direct = reading_ops.current_air_quality(read_ingested(spark, dest), "2025-03-20 12:00:00", deduplicate=False)
    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    assert rounded(snapshot.collect()) == rounded(direct.collect())


def read_table_batches(spark, tables_dir):
    from airlens.sources.tables import read_table
    return read_table(spark, tables_dir, "notifications")


def test_only_single_json_objects_are_parsed(spark):
    good = body("a")
    texts = [good, good + " trailing", good + "," + good, good.replace('"', "'"), "[]", "5", "", None]
    rows = read_notifications(batches(spark, texts)).orderBy("record_index").collect()
    assert [r.parse_ok for r in rows] == [True] + [False] * 7


def test_new_readings_are_kept_while_they_are_numbered(spark, scratch_dir, monkeypatch):
    kept = []
    number = ingest.number_readings

    def spy(rows, start=0):
        kept.append(rows.storageLevel.useDisk)
        return number(rows, start)

    monkeypatch.setattr(ingest, "number_readings", spy)
    ingest_batches(batches(spark, [body("m1"), body("m2")]), destinations_under(scratch_dir))
    assert kept == [True]
