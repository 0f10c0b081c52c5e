"""Stream de-duplication and co-located groups against recursive SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from airlens.plans import stations, streams
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_stream_matches_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same_rows(streams.dedupe_reading_stream(spark, tables), tables, streams.DEDUPE_READING_STREAM_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_windows_from_notifications_match_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same_rows(streams.live_air_quality_from_notifications(spark, tables), tables,
                     streams.LIVE_AIR_QUALITY_FROM_NOTIFICATIONS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_colocated_groups_match_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same_rows(stations.colocated_station_groups(spark, tables), tables,
                     stations.COLOCATED_STATION_GROUPS_SQL)
