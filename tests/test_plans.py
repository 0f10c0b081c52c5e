"""Physical plans: filters reach the scan, joins avoid nested loops, no Python in batch jobs."""

from __future__ import annotations


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_parquet_scan(spark, small_dir):
    from airlens.plans import readings
    plan = _plan(readings.recent_readings(spark, small_dir, as_of="2025-03-20 12:00:00"))
    assert "PushedFilters: [IsNotNull(measurement_time_utc), GreaterThan(measurement_time_utc" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from airlens.plans import readings
    plan = _plan(readings.stale_share_by_network(spark, small_dir))
    assert "ReadSchema: struct<message_send_time_utc:timestamp,measurement_time_utc:timestamp," \
           "source_name:string,arrival_time_utc:timestamp>" in plan


def test_box_join_is_an_equi_join(spark, small_dir):
    from airlens.plans import stations
    plan = _plan(stations.match_points(spark, small_dir))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_batch_jobs_stay_in_the_jvm(spark, small_dir):
    from airlens.plans import ingestion, readings, series
    for df in (readings.current_air_quality(spark, small_dir), readings.sliding_air_quality(spark, small_dir),
               ingestion.validate_readings(spark, small_dir), series.classify_bands(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sliding_windows_spread_panes_not_rows(spark, small_dir):
    from airlens.plans import readings
    plan = _plan(readings.sliding_air_quality(spark, small_dir))
    assert "Expand" not in plan and "Generate" in plan


def test_readers_run_the_session_in_utc(spark, small_dir):
    from airlens.sources.tables import read_readings
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        read_readings(spark, small_dir)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_broadcast_only_below_the_row_limit(spark):
    from airlens.functions.joins import broadcast_if_small
    big = spark.range(10).withColumnRenamed("id", "k")
    small = spark.range(3).withColumnRenamed("id", "k")
    facts = spark.range(100).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(facts.join(broadcast_if_small(small, max_rows=5), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(big, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
