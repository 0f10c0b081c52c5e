"""Serving-store jobs against their SQL statements run by DuckDB."""

from __future__ import annotations

import os

import pytest

from airlens.plans import aggregates as jobs
from tests.compare import assert_same_rows

CASES = [
    ("decode_aggregate_records", jobs.decode_aggregate_records, jobs.DECODE_AGGREGATE_RECORDS_SQL),
    ("write_outcomes", jobs.write_outcomes, jobs.WRITE_OUTCOMES_SQL),
    ("aggregate_history", jobs.aggregate_history, jobs.AGGREGATE_HISTORY_SQL),
    ("serve_latest_aggregates", jobs.serve_latest_aggregates, jobs.SERVE_LATEST_AGGREGATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), tables, sql)
