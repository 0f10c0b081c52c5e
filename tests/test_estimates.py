"""Queries without an SQL statement: checked by accuracy bounds and exact small cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airlens.operators import calibration, coverage
from airlens.operators import readings as ops
from airlens.sources.tables import read_readings
from tests.rows import reading, readings_frame


def test_approximate_station_counts_within_five_percent(spark, mid_dir):
    df = read_readings(spark, mid_dir)
    exact = coverage.count_locations(df).first()[0]
    approx = coverage.approx_count_locations(df).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    exact_daily = {(r[0], r[1]): r[2] for r in df.groupBy(
        F.to_date("measurement_time_utc"), "source_type").agg(F.count_distinct("location")).collect()}
    for r in coverage.approx_daily_distinct_stations(df).collect():
        want = exact_daily[(r.measurement_date, r.source_type)]
        assert abs(r.num_locations - want) <= 0.05 * max(want, 1)


def test_quantiles_are_group_values_within_rank_tolerance(spark, mid_dir):
    df = read_readings(spark, mid_dir)
    kept = ops.first_per_message(df).where(F.col("parameter_value").isNotNull() & ~F.isnan("parameter_value"))
    groups = {}
    for r in kept.select("parameter_name", "city", "parameter_unit", "parameter_value").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in ops.approx_value_quantiles(df).collect():
        values = sorted(groups[(r.parameter_name, r.city, r.parameter_unit)])
        assert r.num_values == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be a value of the group"
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(values))


def test_calibration_recovers_a_known_line(spark):
    # Made-up co-located stations: the reference reads 2 * community + 1 every hour.
    rows = []
    for hour in range(10):
        t = f"2024-01-01 {hour:02d}:30:00"
        community = 3.0 + hour
        rows.append(reading(f"c{hour}", t, t, "Aa", "ug", "50.000000", community,
                            source_type="Community", source_name="lowcost", location="C"))
        rows.append(reading(f"g{hour}", t, t, "Aa", "ug", "50.010000", 2 * community + 1,
                            source_type="Government", source_name="ref", location="G"))
    rows.append(reading("far", "2024-01-01 05:30:00", "2024-01-01 05:30:00", "Aa", "ug", "55.000000", 999.0,
                        source_type="Government", source_name="ref", location="Far"))
    fit = calibration.community_sensor_calibration(readings_frame(spark, rows)).collect()
    assert len(fit) == 1
    line = fit[0]
    assert line.num_pairs == 10
    assert line.slope == pytest.approx(2.0) and line.intercept == pytest.approx(1.0)
    assert line.r_squared == pytest.approx(1.0)


def test_calibrated_snapshot_uses_the_fitted_line(spark):
    from airlens.operators.calibration import calibrated_city_means
    # Made-up co-located stations: the reference reads 2 * community + 1 every hour.
    rows = []
    for hour in range(10):
        t = f"2024-01-01 {hour:02d}:30:00"
        community = 3.0 + hour
        rows.append(reading(f"c{hour}", t, t, "Aa", "ug", "50.000000", community,
                            source_type="Community", source_name="lowcost", location="C"))
        rows.append(reading(f"g{hour}", t, t, "Aa", "ug", "50.010000", 2 * community + 1,
                            source_type="Government", source_name="ref", location="G"))
    out = calibrated_city_means(readings_frame(spark, rows), "2024-01-01 10:00:00").collect()
    assert len(out) == 1
    # Window holds hours 7, 8, 9: community 10, 11, 12 -> 21, 23, 25; reference 21, 23, 25.
    assert out[0].parameter_value == pytest.approx(23.0) and out[0].num_measurements == 6


def test_station_uptime_matches_sql(spark, small_dir):
    from airlens.plans import readings as jobs
    from tests.compare import assert_same_rows
    assert_same_rows(jobs.station_uptime(spark, small_dir), small_dir, jobs.STATION_UPTIME_SQL)


def test_calibration_leaves_out_sensors_without_a_location(spark):
    rows = [reading(f"{kind}{i}", "2024-01-01 10:00:00", "2024-01-01 09:30:00", "Aa", "u", latitude, value,
                    location=location, source_type=kind)
            for i, (latitude, community, reference) in enumerate((("50.01", 1.0, 2.0), ("51.01", 100.0, 200.0)))
            for kind, value, location in (("Community", community, None), ("Government", reference, "G"))]
    assert calibration.calibration_pairs(readings_frame(spark, rows)).collect() == []
