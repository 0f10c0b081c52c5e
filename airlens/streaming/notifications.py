"""Notification ingestion as a stream of queue batches.

Each micro-batch runs the batch ingestion step.  The reading table is the
de-duplication memory and the quarantine is keyed by record position, so a
micro-batch that is replayed after a failure appends, publishes and
quarantines nothing twice; the checkpoint records which batch files were
consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.plans.ingestion import Destinations, ingest_batches
from airlens.schemas import NOTIFICATION_BATCH
from airlens.streaming.state import state_partitions
from airlens.session import ensure_utc


def read_notification_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A file stream of queue batches with the declared schema, oldest files first.

    ``options`` go to the source, such as ``maxFilesPerTrigger`` to bound a micro-batch.
    """
    ensure_utc(spark)
    return spark.readStream.schema(NOTIFICATION_BATCH).format(fmt).options(**options).load(path)


def start_ingestion(stream: DataFrame, dest: Destinations, checkpoint: str, available_now: bool = True,
                    state_partition_count: int | None = None):
    """Start continuous ingestion of queue batches into ``dest``."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _epoch: ingest_batches(batch, dest))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(stream.sparkSession, state_partition_count):
        return writer.start()
