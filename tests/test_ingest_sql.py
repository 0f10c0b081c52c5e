"""Notification jobs against their SQL statements run by DuckDB."""

from __future__ import annotations

import os

import pytest

from airlens.plans import ingestion as jobs
from airlens.plans import streams
from tests.compare import assert_same_rows

CASES = [
    ("normalize_readings", jobs.normalize_readings, jobs.NORMALIZE_READINGS_SQL),
    ("validate_readings", jobs.validate_readings, jobs.VALIDATE_READINGS_SQL),
    ("reject_summary", jobs.reject_summary, jobs.REJECT_SUMMARY_SQL),
    ("quarantined_notifications", jobs.quarantined_notifications, jobs.QUARANTINED_NOTIFICATIONS_SQL),
    ("ingest_notifications", jobs.ingest_notifications, jobs.INGEST_NOTIFICATIONS_SQL),
    ("notification_city_snapshot", jobs.notification_city_snapshot, jobs.NOTIFICATION_CITY_SNAPSHOT_SQL),
    ("ingest_notification_stream", streams.ingest_notification_stream, jobs.INGEST_NOTIFICATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), tables, sql)
