"""The serving store fed by the encoded window stream.

Each micro-batch of stream batches is decoded, merged into the keyed store
(newest window per key wins) and its per-batch outcomes are recorded.  Both
sinks are idempotent, so a micro-batch replayed after a failure changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airlens.operators import aggregates as ops
from airlens.schemas import AGGREGATE_BATCH, CITY_AGGREGATE, CITY_AGGREGATE_COLUMNS, CITY_KEYS
from airlens.sinks import files, keyed_store, tables as sinks
from airlens.sources.aggregates import read_aggregate_records
from airlens.streaming.state import state_partitions
from airlens.session import ensure_utc

OUTCOMES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("num_succeeded", T.IntegerType()),
    T.StructField("num_failed", T.IntegerType()),
])

# Store items: the aggregate columns plus their order (window end, then sequence number).
STORE_ITEM = T.StructType(CITY_AGGREGATE.fields + [T.StructField("item_order", T.StructType([
    T.StructField("t", T.TimestampType()),
    T.StructField("s", T.StructType([T.StructField("n", T.IntegerType()), T.StructField("d", T.StringType())])),
]))])


def serve_batches(batches: DataFrame, store: str, outcomes: str) -> None:
    """Upsert one or more stream batches into the store and record their outcomes.

    Failed records are skipped and counted.  Outcomes of a batch already
    recorded are not recorded again, so a replay leaves both sinks unchanged.
    """
    spark = batches.sparkSession
    decoded = read_aggregate_records(batches).persist()
    keyed_store.upsert_latest(ops.store_items(decoded), store, CITY_KEYS, "item_order")
    counts = ops.write_outcomes(decoded, batches)
    seen = sinks.read_table_or_empty(spark, outcomes, OUTCOMES).select("batch_id")
    new_counts = counts.join(seen, "batch_id", "left_anti").select(*counts.columns)
    if not new_counts.isEmpty():
        sinks.append_rows(new_counts, outcomes)
    decoded.unpersist()


def read_served(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete version of the serving store."""
    return keyed_store.read_store(spark, store, STORE_ITEM).select(*CITY_AGGREGATE_COLUMNS)


def served_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """Recorded succeeded and failed counts per stream batch."""
    if files.exists(spark, outcomes):
        return spark.read.schema(OUTCOMES).parquet(outcomes)
    return spark.createDataFrame([], OUTCOMES)


def read_aggregate_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A file stream of aggregate batches with the declared schema, oldest files first.

    ``options`` go to the source, such as ``maxFilesPerTrigger`` to bound a micro-batch.
    """
    ensure_utc(spark)
    return spark.readStream.schema(AGGREGATE_BATCH).format(fmt).options(**options).load(path)


def start_serving(stream: DataFrame, store: str, outcomes: str, checkpoint: str, available_now: bool = True,
                  state_partition_count: int | None = None):
    """Upsert every micro-batch into the keyed store and record per-batch outcomes."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _epoch: serve_batches(batch, store, outcomes))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(stream.sparkSession, state_partition_count):
        return writer.start()
