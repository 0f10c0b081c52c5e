"""Comparisons of sources, and status changes, against their SQL statements run by DuckDB."""

from __future__ import annotations

import os

import pytest

from airlens.plans import comparisons, series
from tests.compare import assert_same_rows

CASES = [
    (comparisons.feed_api_coverage, comparisons.FEED_API_COVERAGE_SQL),
    (comparisons.exceedance_hours, comparisons.EXCEEDANCE_HOURS_SQL),
    (comparisons.snapshot_stream_agreement, comparisons.SNAPSHOT_STREAM_AGREEMENT_SQL),
    (comparisons.snapshot_hindsight, comparisons.SNAPSHOT_HINDSIGHT_SQL),
    (comparisons.network_bias_trend, comparisons.NETWORK_BIAS_TREND_SQL),
    (series.series_status_changes, series.SERIES_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0
