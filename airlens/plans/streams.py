"""Stream jobs back-tested on stored history.

Each job lands a stored table slice by slice in its delivery order and runs
the live job with ``availableNow`` after each slice, then returns what the
job's sinks hold.  Running the same job again with the same folder resumes
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.plans.ingestion import JUDGED_NOTIFICATIONS_SQL, RECORD, destinations_under, read_ingested
from airlens.plans.readings import SLIDING_AIR_QUALITY_SQL
from airlens.schemas import READING_STREAM
from airlens.session import work_folder
from airlens.sinks import files
from airlens.sources.tables import read_table
from airlens.streaming import notifications as notification_stream
from airlens.streaming import readings as reading_stream
from airlens.streaming.replay import land_in_order
from airlens.streaming.state import cluster_parallelism

READING_ORDER = ("arrival_time_utc", "message_id")
BATCH_ORDER = ("batch_id",)
ARRIVAL_ORDER = ("received_at", "batch_id")


def dedupe_reading_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          num_slices: int = 2) -> DataFrame:
    """Readings without redeliveries, remembered for three hours of arrival time."""
    root = work_folder(spark, "dedupe-stream", folder)
    landing, output = f"{root}/landing", f"{root}/emitted"
    for _ in land_in_order(read_table(spark, tables_dir, "readings"), landing, READING_ORDER, num_slices):
        reading_stream.write_deduplicated(
            reading_stream.read_reading_stream(spark, f"{landing}/slice-*"), output, f"{root}/checkpoint",
        ).awaitTermination()
    return reading_stream.read_published(spark, output, READING_STREAM, "parquet")


def ingest_notification_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                               num_slices: int = 2) -> DataFrame:
    """Ingest the stored queue batches as a stream and return the reading table."""
    root = work_folder(spark, "ingest-stream", folder)
    landing = f"{root}/landing"
    dest = destinations_under(root)
    for _ in land_in_order(read_table(spark, tables_dir, "notifications"), landing, BATCH_ORDER, num_slices):
        notification_stream.start_ingestion(
            notification_stream.read_notification_stream(spark, f"{landing}/slice-*"), dest, f"{root}/checkpoint",
            state_partition_count=cluster_parallelism(spark)).awaitTermination()
    return read_ingested(spark, dest)


def live_air_quality_from_notifications(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                        num_slices: int = 2) -> DataFrame:
    """Three-hour city means from raw notifications, through all stages of the live feed.

    Queue batches are ingested as a stream, which publishes accepted readings
    and quarantines the rest.  The published readings are read back as a
    stream, recorded with their arrival times, and summed up in sliding
    windows, which are published as they close.  Each stage has a checkpoint of
    its own.  The clock starts after the last batch and closes the last windows.
    """
    root = work_folder(spark, "live-air-quality", folder)
    landing, arrivals, output = f"{root}/landing", f"{root}/arrivals", f"{root}/published"
    dest = destinations_under(root)
    count = cluster_parallelism(spark)

    def publish_windows(clock: bool) -> None:
        if files.exists(spark, arrivals):
            stream = reading_stream.with_clock(reading_stream.read_reading_stream(spark, arrivals), clock)
            reading_stream.publish_sliding_air_quality(
                stream, output, f"{root}/checkpoint-windows", state_partition_count=count).awaitTermination()

    for _ in land_in_order(read_table(spark, tables_dir, "notifications"), landing, ARRIVAL_ORDER, num_slices):
        notification_stream.start_ingestion(
            notification_stream.read_notification_stream(spark, f"{landing}/slice-*"), dest, f"{root}/checkpoint-ingest",
            state_partition_count=count).awaitTermination()
        if files.exists(spark, dest.records):
            reading_stream.store_arrivals(reading_stream.read_published_readings(spark, dest.records), arrivals,
                                          f"{root}/checkpoint-arrivals").awaitTermination()
        publish_windows(clock=False)
    publish_windows(clock=True)
    return reading_stream.parse_aggregate_records(reading_stream.read_published(spark, output, RECORD, "json"))


# --------------------------------------------------------------------------- SQL statements of results

# A copy is emitted when no emitted copy of its message arrived at most three
# hours before it: the first arrival, then the first arrival more than three
# hours after the last emitted one, and so on.
DEDUPE_READING_STREAM_SQL = """
WITH RECURSIVE emitted(message_id, t) AS (
    SELECT message_id, min(arrival_time_utc) FROM readings GROUP BY message_id
    UNION ALL
    SELECT e.message_id,
           (SELECT min(r.arrival_time_utc) FROM readings r
            WHERE r.message_id = e.message_id AND r.arrival_time_utc > e.t + INTERVAL 3 HOURS)
    FROM emitted e
    WHERE EXISTS (SELECT 1 FROM readings r
                  WHERE r.message_id = e.message_id AND r.arrival_time_utc > e.t + INTERVAL 3 HOURS))
SELECT r.* FROM readings r JOIN emitted e ON r.message_id = e.message_id AND r.arrival_time_utc = e.t
QUALIFY row_number() OVER (PARTITION BY r.message_id, r.arrival_time_utc) = 1
"""

# The sliding windows over the accepted notifications, each message once, arriving with their batch.
LIVE_AIR_QUALITY_FROM_NOTIFICATIONS_SQL = f"""
WITH readings AS (
    SELECT * RENAME (received_at AS arrival_time_utc) FROM ({JUDGED_NOTIFICATIONS_SQL}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, batch_id, record_index) = 1)
SELECT * FROM ({SLIDING_AIR_QUALITY_SQL})
"""
