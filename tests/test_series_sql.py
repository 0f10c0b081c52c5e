"""Series jobs against their SQL statements run by DuckDB."""

from __future__ import annotations

import os

import pytest

from airlens.plans import series as jobs
from airlens.plans import stations
from tests.compare import assert_same_rows

CASES = [
    ("read_series_values", jobs.read_series_values, jobs.READ_SERIES_VALUES_SQL),
    ("samples_in_timespan", jobs.samples_in_timespan, jobs.SAMPLES_IN_TIMESPAN_SQL),
    ("valid_samples", jobs.valid_samples, jobs.VALID_SAMPLES_SQL),
    ("series_sample_history", jobs.series_sample_history, jobs.SERIES_SAMPLE_HISTORY_SQL),
    ("daily_series_means", jobs.daily_series_means, jobs.DAILY_SERIES_MEANS_SQL),
    ("catalog_mismatches", jobs.catalog_mismatches, jobs.CATALOG_MISMATCHES_SQL),
    ("read_series_catalog", jobs.read_series_catalog_job, jobs.READ_SERIES_CATALOG_SQL),
    ("flatten_series_metadata", jobs.flatten_series_metadata, jobs.FLATTEN_SERIES_METADATA_SQL),
    ("explode_reference_bands", jobs.explode_reference_bands, jobs.EXPLODE_REFERENCE_BANDS_SQL),
    ("build_series_metadata", jobs.build_series_metadata, jobs.BUILD_SERIES_METADATA_SQL),
    ("export_series_metadata_csv", jobs.export_series_metadata_csv, jobs.EXPORT_SERIES_METADATA_CSV_SQL),
    ("distinct_series", jobs.distinct_series, jobs.DISTINCT_SERIES_SQL),
    ("restrict_to_known_series", jobs.restrict_to_known_series, jobs.RESTRICT_TO_KNOWN_SERIES_SQL),
    ("series_means", jobs.series_means, jobs.SERIES_MEANS_SQL),
    ("enrich_series", jobs.enrich_series, jobs.ENRICH_SERIES_SQL),
    ("classify_bands", jobs.classify_bands, jobs.CLASSIFY_BANDS_SQL),
    ("unmatched_series_means", jobs.unmatched_series_means, jobs.UNMATCHED_SERIES_MEANS_SQL),
    ("refresh_series_status", jobs.refresh_series_status, jobs.REFRESH_SERIES_STATUS_SQL),
    ("current_series_status", jobs.current_series_status, jobs.CURRENT_SERIES_STATUS_SQL),
    ("band_summary_per_run", jobs.band_summary_per_run, jobs.BAND_SUMMARY_PER_RUN_SQL),
    ("select_phenomenon", stations.select_phenomenon, stations.SELECT_PHENOMENON_SQL),
    ("location_detail", stations.location_detail, stations.LOCATION_DETAIL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), tables, sql)


LOOKUPS = [
    ("match_points", stations.match_points, stations.MATCH_POINTS_SQL),
    ("resolve_locations", stations.resolve_locations, stations.RESOLVE_LOCATIONS_SQL),
    ("resolve_clicks", stations.resolve_clicks, stations.RESOLVE_CLICKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", LOOKUPS, ids=[c[0] for c in LOOKUPS])
def test_lookups_match_brute_force_sql(spark, data_root, scale, name, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), tables, sql)
