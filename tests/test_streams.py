"""Stream jobs against their batch versions, brute force, and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from airlens.plans import ingestion, streams
from airlens.schemas import READING_STREAM
from airlens.sources.tables import read_table


def _heartbeat(spark, after: dt.datetime, landing: str) -> None:
    """A heartbeat row (null message id) far enough after the data to close every window."""
    row = [None] * (len(READING_STREAM.fields) - 1) + [after + dt.timedelta(hours=3, minutes=5)]
    spark.createDataFrame([tuple(row)], READING_STREAM).coalesce(1).write.parquet(f"{landing}/slice-99999")


def _record_schema():
    return T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def test_notification_stream_equals_batch_ingestion(spark, small_dir, scratch_dir):
    streamed = streams.ingest_notification_stream(spark, small_dir, folder=f"{scratch_dir}/stream", num_slices=3)
    batch = ingestion.ingest_notifications(spark, small_dir, folder=f"{scratch_dir}/batch")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    again = streams.ingest_notification_stream(spark, small_dir, folder=f"{scratch_dir}/stream2", num_slices=3)
    assert again.count() == batch.count()


def test_serving_store_holds_newest_per_key(spark, small_dir):
    from airlens.operators import aggregates as agg_ops
    from airlens.plans import aggregates
    from airlens.sources.aggregates import read_aggregate_records
    served = aggregates.serve_latest_aggregates(spark, small_dir)
    records = read_aggregate_records(read_table(spark, small_dir, "aggregate_batches"))
    expected = agg_ops.latest_per_key(agg_ops.store_items(records), F.col("item_order"))
    assert sorted(map(tuple, served.collect())) == sorted(map(tuple, expected.collect()))
