"""Click matching, first-match resolution and co-located groups."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import types as T

from airlens.operators import coverage
from airlens.operators import stations as ops

STATUS = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DecimalType(8, 6)), T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("parameter_name", T.StringType()), T.StructField("reference_color", T.StringType()),
])
PROBES = T.StructType([T.StructField("probe_id", T.LongType()), T.StructField("phenomenon_label", T.StringType()),
                       T.StructField("click", T.StringType())])


def _status(spark):
    # Made-up stations: North-1 and North-2 lie 0.00005 degrees apart.
    return spark.createDataFrame([
        (1, "North-1", Decimal("50.000000"), Decimal("4.000000"), "Ozone", "green"),
        (2, "North-2", Decimal("50.000050"), Decimal("4.000050"), "Ozone", "green"),
    ], STATUS)


def test_first_match_wins_not_nearest(spark):
    probes = spark.createDataFrame([
        (1, "O3", '{"lat": 50.00009, "lng": 4.00009}'),
        (2, "O3", '{"latitude": "50.00014", "longitude": "4.0"}'),
        (3, "O3", '{"lat": 50.001, "lng": 4.0}'),
        (4, "O3", None), (5, "O3", '{"x": 1}'), (6, "XX", '{"lat": 50.0, "lng": 4.0}'),
    ], PROBES)
    got = {r.probe_id: r.location_name for r in ops.resolve_locations(ops.click_points(probes), _status(spark)).collect()}
    assert got == {1: "North-1", 2: "North-2", 3: None, 4: None, 5: None, 6: None}


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(3)
    stations = [(i, f"S{i}", Decimal(f"{50 + rnd.randint(0, 400) / 100000:.6f}"),
                 Decimal(f"{4 + rnd.randint(0, 400) / 100000:.6f}"), "Ozone", "c") for i in range(60)]
    probes = [(i, "O3", f'{{"lat": {50 + rnd.randint(-20, 420) / 100000}, "lng": {4 + rnd.randint(-20, 420) / 100000}}}')
              for i in range(300)]
    got = {(r.probe_id, r.location_name) for r in ops.match_points(
        ops.click_points(spark.createDataFrame(probes, PROBES)), spark.createDataFrame(stations, STATUS)).collect()}
    tol = Decimal("0.0001")
    want = set()
    import json
    for pid, _, click in probes:
        c = json.loads(click)
        lat, lng = Decimal(str(c["lat"])), Decimal(str(c["lng"]))
        for _, name, slat, slng, _, _ in stations:
            if abs(lat - slat) <= tol and abs(lng - slng) <= tol:
                want.add((pid, name))
    assert got == want and want


def test_colocated_groups_follow_chains(spark):
    schema = "location string, latitude decimal(8,6), longitude decimal(9,6)"
    stations = spark.createDataFrame([
        ("b", Decimal("50.000000"), Decimal("4.000000")), ("a", Decimal("50.000100"), Decimal("4.000000")),
        ("c", Decimal("50.000200"), Decimal("4.000000")), ("z", Decimal("51.000000"), Decimal("4.000000")),
    ], schema)
    got = {r.location: (r.group_id, r.group_size) for r in ops.colocated_groups(stations).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "z": ("z", 1)}


def test_markers_and_labels(spark):
    status = spark.createDataFrame([(1, "42R1 - Town", Decimal("50.0"), Decimal("4.0"), "Ozone", "green")],
                                   STATUS).selectExpr("*", "12.5 as parameter_value", "3 as num_measurements")
    row = ops.station_markers(ops.select_phenomenon(status, "O3")).collect()[0]
    assert row.station_name == "Town" and "Town" in row.label and "12.5" in row.label and "3" in row.label
    assert ops.select_phenomenon(status, "unknown").count() == 0


def test_a_long_chain_and_a_crowded_point_are_one_group(spark):
    chain = [(f"s{i:02d}", Decimal("50.000000") + Decimal("0.00008") * i, Decimal("4.000000")) for i in range(20)]
    crowd = [(f"t{i:02d}", Decimal("50.000000"), Decimal("4.000000")) for i in range(30)]
    stations = spark.createDataFrame(chain + crowd, "location string, latitude decimal(8,6), longitude decimal(9,6)")
    assert {(r.group_id, r.group_size) for r in ops.colocated_groups(stations).collect()} == {("s00", 50)}


def test_no_readings_mean_no_locations(spark):
    assert coverage.count_locations(spark.createDataFrame([], "location string")).first()[0] == 0


def test_clicks_keep_written_digits_and_may_be_far_out(spark):
    # Made-up clicks: just outside the box, on its edge as text, and beyond any cell number.
    probes = spark.createDataFrame([
        (1, "O3", '{"lat": 50.000150000000003, "lng": 4.00005}'),
        (2, "O3", '{"latitude": "50.00015", "longitude": "4.00005"}'),
        (3, "O3", '{"lat": 1e16, "lng": 4.0}')], PROBES)
    found = ops.match_points(ops.click_points(probes), _status(spark).where("series_id = 2")).collect()
    assert [r.probe_id for r in found] == [2]
