"""City snapshot and sliding windows on a small hand-made table."""

from __future__ import annotations

from decimal import Decimal

import pytest

from airlens.operators import readings as ops
from tests.rows import reading, readings_frame, ts

# Made-up readings on 2024-01-01 around an evaluation time of 12:00.
ROWS = [
    reading("r1", "2024-01-01 11:00:00", "2024-01-01 09:00:00", "Aa", "ug", "50.000000", 100.0),
    reading("r2", "2024-01-01 11:01:00", "2024-01-01 09:00:01", "Aa", "ug", "50.000000", 10.0),
    reading("r3", "2024-01-01 11:59:59", "2024-01-01 11:30:00", "Aa", "ug", "50.000001", 20.0),
    reading("r4", "2024-01-01 12:00:00", "2024-01-01 12:30:00", "Aa", "ug", "50.000001", None),
    reading("r5", "2024-01-01 11:30:00", "2024-01-01 11:00:00", "Aa", "ppm", "50.000000", -99.99),
    reading("r6", "2024-01-01 11:30:00", "2024-01-01 08:30:00", "Bb", "ug", "51.000000", 7.0),
    reading("r7", "2024-01-01 11:30:00", "2024-01-01 11:00:00", None, "ug", "51.000000", 5.0),
]


@pytest.fixture()
def frame(spark):
    return readings_frame(spark, ROWS)


def _by_key(rows):
    return {(r["city"], r["parameter_unit"]): r for r in rows}


def test_snapshot_groups_and_measures(frame):
    out = _by_key(ops.current_air_quality(frame, "2024-01-01 12:00:00").collect())
    assert set(out) == {("Aa", "ug"), ("Aa", "ppm"), (None, "ug")}
    aa = out[("Aa", "ug")]
    assert aa["latitude"] == Decimal("50.000001")
    assert aa["parameter_value"] == pytest.approx(15.0)
    assert aa["num_measurements"] == 3
    assert out[("Aa", "ppm")]["parameter_value"] == pytest.approx(-99.99)
    assert out[(None, "ug")]["parameter_value"] == pytest.approx(5.0)
    assert aa["evaluation_time_utc"] == ts("2024-01-01 12:00:00")


def test_window_ending_at_noon(frame):
    rows = ops.sliding_air_quality(frame).where("evaluation_time_utc = timestamp'2024-01-01 12:00:00'").collect()
    out = _by_key(rows)
    assert set(out) == {("Aa", "ug"), ("Aa", "ppm"), (None, "ug")}
    aa = out[("Aa", "ug")]
    assert aa["latitude"] == Decimal("50.000000")
    assert aa["parameter_value"] == pytest.approx(130.0 / 3)
    assert aa["num_measurements"] == 3


def test_arrival_on_window_end_counts_in_next_36_windows(frame):
    rows = ops.sliding_air_quality(frame.where("message_id = 'r4'")).collect()
    ends = sorted(r["evaluation_time_utc"] for r in rows)
    assert len(ends) == 36
    assert ends[0] == ts("2024-01-01 12:05:00") and ends[-1] == ts("2024-01-01 15:00:00")


def test_sliding_counts_are_36_times_fresh_rows(spark, small_dir):
    from airlens.sources.tables import read_readings
    df = read_readings(spark, small_dir)
    fresh = ops.drop_stale(df).count()
    total = ops.sliding_air_quality(df).agg({"num_measurements": "sum"}).first()[0]
    assert total == 36 * fresh


def test_redelivered_message_counts_once(spark):
    rows = [reading("m", "2024-01-01 11:00:00", "2024-01-01 10:00:00", "Aa", "ug", "50.0", 10.0,
                    sent="2024-01-01 10:59:00"),
            reading("m", "2024-01-01 11:10:00", "2024-01-01 10:00:00", "Aa", "ug", "50.0", 30.0,
                    sent="2024-01-01 11:09:00")]
    out = ops.current_air_quality(readings_frame(spark, rows), "2024-01-01 12:00:00").collect()
    assert len(out) == 1 and out[0]["num_measurements"] == 1 and out[0]["parameter_value"] == 10.0


def test_backfill_equals_refreshes_one_by_one(spark, small_dir):
    from airlens.sources.tables import read_readings
    df = read_readings(spark, small_dir)
    backfill = ops.backfill_city_snapshots(df)
    times = [r[0] for r in backfill.select("evaluation_time_utc").distinct().orderBy("evaluation_time_utc")
             .limit(40).collect()]
    for t in times[::10]:
        at = t.strftime("%Y-%m-%d %H:%M:%S")
        seen = df.where(df.message_send_time_utc <= ops.timestamp_literal(at))
        one = {tuple(r) for r in ops.current_air_quality(seen, at).collect()}
        part = {tuple(r) for r in backfill.where(backfill.evaluation_time_utc == ops.timestamp_literal(at)).collect()}
        assert {r[:4] + r[5:] for r in one} == {r[:4] + r[5:] for r in part}


def test_coordinate_means_round_half_away_from_zero(spark):
    rows = [reading("a", "2024-01-01 11:00:00", "2024-01-01 11:00:00", "Aa", "ug", "50.000001", 1.0,
                    longitude="-0.000001"),
            reading("b", "2024-01-01 11:00:01", "2024-01-01 11:00:01", "Aa", "ug", "50.000002", 1.0,
                    longitude="-0.000002"),
            reading("c", "2024-01-01 11:00:02", "2024-01-01 11:00:02", "Aa", "ug", None, 1.0, longitude=None)]
    out = ops.current_air_quality(readings_frame(spark, rows), "2024-01-01 12:00:00").collect()[0]
    assert out.latitude == Decimal("50.000002") and out.longitude == Decimal("-0.000002")
    assert out.num_measurements == 3


def test_empty_table_gives_an_empty_snapshot(spark):
    assert ops.current_air_quality(readings_frame(spark, []), None).collect() == []


def test_snapshot_compares_all_copies_of_recent_messages(spark):
    # The first copy was measured before the time span, so its late copy must not count.
    rows = [reading("a", "2024-01-01 06:00:00", "2024-01-01 05:00:00", "Aa", "u", "50.0", 1.0),
            reading("a", "2024-01-01 12:00:00", "2024-01-01 11:00:00", "Aa", "u", "50.0", 9.0),
            reading("b", "2024-01-01 12:00:00", "2024-01-01 11:00:00", "Aa", "u", "50.0", 3.0)]
    (found,) = ops.current_air_quality(readings_frame(spark, rows), "2024-01-01 12:00:00").collect()
    assert (found.parameter_value, found.num_measurements) == (3.0, 1)
