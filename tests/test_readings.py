"""Reading-table jobs against their SQL statements, plus edge cases."""

from __future__ import annotations

import pytest

from airlens.plans import readings as jobs
from tests.compare import assert_same_rows

SQL_CASES = [
    ("current_air_quality", jobs.CURRENT_AIR_QUALITY_SQL),
    ("recent_readings", jobs.RECENT_READINGS_SQL),
    ("drop_stale", jobs.DROP_STALE_SQL),
    ("hourly_city_means", jobs.HOURLY_CITY_MEANS_SQL),
    ("failed_sample_share", jobs.FAILED_SAMPLE_SHARE_SQL),
    ("stale_share_by_network", jobs.STALE_SHARE_BY_NETWORK_SQL),
    ("redelivery_report", jobs.REDELIVERY_REPORT_SQL),
    ("station_activity", jobs.STATION_ACTIVITY_SQL),
    ("assign_row_ids", jobs.ASSIGN_ROW_IDS_SQL),
    ("new_messages", jobs.NEW_MESSAGES_SQL),
    ("preview", jobs.PREVIEW_SQL),
    ("count_locations", jobs.COUNT_LOCATIONS_SQL),
    ("coverage_by_source", jobs.COVERAGE_BY_SOURCE_SQL),
    ("sliding_air_quality", jobs.SLIDING_AIR_QUALITY_SQL),
    ("backfill_city_snapshots", jobs.BACKFILL_CITY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, small_dir, name, sql):
    result = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(result, small_dir, sql)


@pytest.mark.parametrize("slices", [1, 5, 40])
def test_row_ids_do_not_depend_on_slicing(spark, mid_dir, slices):
    from airlens.operators import readings as ops
    from airlens.sources.tables import read_readings
    kept = ops.first_per_message(read_readings(spark, mid_dir).select(
        "message_id", "message_send_time_utc", "arrival_time_utc")).select("message_id", "arrival_time_utc")
    numbered = ops.assign_row_ids(kept, num_slices=slices)
    assert_same_rows(numbered, mid_dir, jobs.ASSIGN_ROW_IDS_SQL)
