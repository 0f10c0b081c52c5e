"""Measurement-API jobs against their SQL statements run by DuckDB."""

from __future__ import annotations

import os

import pytest

from airlens.plans import api as jobs
from tests.compare import assert_same_rows

CASES = [
    ("read_api_results_job", jobs.READ_API_RESULTS_SQL),
    ("table_shape", jobs.TABLE_SHAPE_SQL),
    ("coverage_by_sensor", jobs.COVERAGE_BY_SENSOR_SQL),
    ("query_measurements", jobs.QUERY_MEASUREMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, sql)
