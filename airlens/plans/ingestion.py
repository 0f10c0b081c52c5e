"""Notification ingestion jobs.

``ingest_batches`` turns queue batches into validated readings: it appends new
messages to the reading table, publishes one keyed JSON record per appended
reading and sets rejected records aside with their reason.  The reading table
is the memory of ingested message ids, so replaying a batch appends, publishes
and quarantines nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators import ingest, readings as reading_ops
from airlens.plans.readings import CITY_MEASURES_SQL
from airlens.schemas import CITY_AGGREGATE, READING_COLUMNS, STORED_READING
from airlens.session import work_folder
from airlens.sinks import files, tables as sinks
from airlens.sources.notifications import read_notification_batches, read_notifications, spread_for_parsing
from airlens.sources.tables import read_table

QUARANTINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("record_index", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])
RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

# New readings on their way to the table and the record stream.
JOURNAL = T.StructType(STORED_READING.fields + [T.StructField("received_at", T.TimestampType())])

# The reading table is partitioned by measurement day.
PARTITION_COLUMN = "measurement_date"
STORED_READING_TABLE = T.StructType(STORED_READING.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])


@dataclass(frozen=True)
class Destinations:
    """Where ingestion writes.  Table and record stream switch independently."""

    reading_table: str
    records: str
    quarantine: str
    write_table: bool = True
    publish: bool = True

    @property
    def journal(self) -> str:
        """Rows of the call under way; empty once they are written everywhere."""
        return f"{self.quarantine.rstrip('/')}_journal"


def destinations_under(folder: str, write_table: bool = True, publish: bool = True) -> Destinations:
    return Destinations(f"{folder}/readings", f"{folder}/records", f"{folder}/quarantine",
                        write_table, publish)


def _known_message_ids(spark: SparkSession, dest: Destinations) -> DataFrame:
    if dest.write_table:
        return read_reading_table(spark, dest.reading_table).select("message_id")
    return _read_records(spark, dest).select(F.get_json_object("value", "$.message_id").alias("message_id"))


def _read_records(spark: SparkSession, dest: Destinations) -> DataFrame:
    if files.exists(spark, dest.records):
        return spark.read.schema(RECORD).json(dest.records)
    return spark.createDataFrame([], RECORD)


def _deliver(rows: DataFrame, dest: Destinations, resumed: bool = False) -> None:
    """Write new readings to the table and the record stream; a resumed delivery skips what is there already."""
    spark = rows.sparkSession
    to_store = to_publish = rows
    if resumed:
        stored = read_reading_table(spark, dest.reading_table).select("message_id")
        published = _read_records(spark, dest).select(F.get_json_object("value", "$.message_id").alias("message_id"))
        to_store, to_publish = (rows.join(x, "message_id", "left_anti").select(*rows.columns) for x in (stored, published))
    if dest.write_table:
        dated = to_store.select(*STORED_READING.fieldNames()).withColumn(PARTITION_COLUMN, F.to_date("measurement_time_utc"))
        sinks.append_rows(dated, dest.reading_table, partition_by=[PARTITION_COLUMN])
    if dest.publish:
        sinks.publish_records(sinks.reading_records(to_publish, arrival="received_at"), dest.records)
    sinks.replace_snapshot(spark.createDataFrame([], JOURNAL), dest.journal)


def ingest_batches(batches: DataFrame, dest: Destinations) -> DataFrame:
    """Ingest queue batches; returns the readings appended by this call.

    Records are parsed and validated in one pass.  Of accepted records
    sharing a message id, the first by (received_at, batch_id, position) is
    kept; ids already ingested are skipped; the new readings are numbered
    after the table's last row.

    New readings are noted in a journal before they are written anywhere.  A
    call that finds readings there first completes the one that broke off, so
    table and records end up with the same rows, each once.
    """
    if not (dest.write_table or dest.publish):
        raise ValueError("ingestion needs at least one destination: the table or the record stream")
    spark = batches.sparkSession
    pending = sinks.read_snapshot(spark, dest.journal, JOURNAL)
    if not pending.isEmpty():
        _deliver(pending, dest, resumed=True)
    judged = ingest.judge_notifications(read_notifications(batches))
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)

    rejects = ingest.quarantined(judged)
    old_rejects = sinks.read_table_or_empty(spark, dest.quarantine, QUARANTINE)
    new_rejects = rejects.join(old_rejects.select("batch_id", "record_index"), ["batch_id", "record_index"],
                               "left_anti").select(*rejects.columns)

    candidates = ingest.first_accepted(ingest.accepted(judged))
    # Ids of this call that are already stored: the stored ids are filtered by
    # the (small) incoming ids, which Spark may broadcast, so the table's ids
    # are scanned but never shuffled; only the few hits meet the candidates.
    already = _known_message_ids(spark, dest).join(candidates.select("message_id"), "message_id", "left_semi")
    fresh = candidates.join(already, "message_id", "left_anti").select(*candidates.columns)
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)  # numbering goes over these rows several times
    start = 0
    if dest.write_table:
        last = read_reading_table(spark, dest.reading_table).agg(F.max("row")).first()[0]
        start = int(last or 0)
    # Read back from the journal: appending to the table would make Spark compute these rows anew,
    # and then find their ids already stored.
    journal = sinks.replace_snapshot(ingest.number_readings(fresh, start), dest.journal)
    new_rows = spark.read.schema(JOURNAL).parquet(journal)
    fresh.unpersist()

    if not new_rejects.isEmpty():
        sinks.append_rows(new_rejects, dest.quarantine)
    if not new_rows.isEmpty():
        _deliver(new_rows, dest)
    judged.unpersist()
    return new_rows.select(*STORED_READING.fieldNames())


def ingest_path(spark: SparkSession, path: str, dest: Destinations, fmt: str = "parquet") -> DataFrame:
    """Ingest one stored queue batch file or a folder of them (declared schema); see ``ingest_batches``."""
    return ingest_batches(spread_for_parsing(read_notification_batches(spark, path, fmt)), dest)


def read_reading_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored reading table with its ``measurement_date`` partition column.

    Filters on ``measurement_date`` prune whole partitions; the city snapshot
    adds one derived from its time window.
    """
    return sinks.read_table_or_empty(spark, path, STORED_READING_TABLE)


def read_ingested(spark: SparkSession, dest: Destinations) -> DataFrame:
    """The stored reading table in its row layout (row number and 13 reading columns)."""
    return read_reading_table(spark, dest.reading_table).select(*STORED_READING.fieldNames())


def read_quarantine(spark: SparkSession, dest: Destinations) -> DataFrame:
    return sinks.read_table_or_empty(spark, dest.quarantine, QUARANTINE)


# --------------------------------------------------------------------------- registered jobs

def read_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, tables_dir, "notifications"))


def read_notifications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue batches unnested to one parsed row per notification."""
    return read_notifications(read_batches(spark, tables_dir))


def normalize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsable notification flattened to the 13 reading columns."""
    return ingest.normalize_readings(read_notifications_job(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation verdict of every notification."""
    return ingest.validate_readings(read_notifications_job(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications per validation outcome."""
    return ingest.reject_summary(read_notifications_job(spark, tables_dir))


def quarantined_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications set aside by validation, with their reason."""
    return ingest.quarantined(ingest.judge_notifications(read_notifications_job(spark, tables_dir)))


def ingest_notifications(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest every stored queue batch into a fresh reading table and return the table."""
    dest = destinations_under(work_folder(spark, "ingest", folder))
    ingest_batches(read_batches(spark, tables_dir), dest)
    return read_ingested(spark, dest)


def notification_city_snapshot(spark: SparkSession, tables_dir: str, as_of=None,
                               folder: str | None = None) -> DataFrame:
    """Ingest the stored notifications, then refresh the three-hour city snapshot from them."""
    root = work_folder(spark, "notification-snapshot", folder)
    dest = destinations_under(root)
    ingest_batches(read_batches(spark, tables_dir), dest)
    table = read_reading_table(spark, dest.reading_table)
    as_of = as_of or reading_ops.latest_time_text(table, "measurement_time_utc")
    if as_of is None:
        snapshot = spark.createDataFrame([], CITY_AGGREGATE)
    else:
        snapshot = reading_ops.current_air_quality(table, as_of, deduplicate=False)
    target = f"{root}/city_snapshot"
    sinks.replace_snapshot(snapshot, target)
    return sinks.read_snapshot(spark, target, CITY_AGGREGATE)


# --------------------------------------------------------------------------- SQL statements of results

def _attr_sql(name: str) -> str:
    return f"json_extract_string(jbody, '$.MessageAttributes.{name}.Value')"


def _time_sql(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}Z"
    return (f"CASE WHEN regexp_full_match({text}, '{pattern}') "
            f"THEN date_trunc('second', try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%fZ')) END")


# Every record with its reading columns and the first failing validation rule.
JUDGED_NOTIFICATIONS_SQL = f"""
WITH records AS (
    SELECT batch_id, received_at, unnest(records).body AS body, generate_subscripts(records, 1) - 1 AS record_index
    FROM notifications),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END AS parse_ok FROM records),
flat AS (
    SELECT batch_id, CAST(record_index AS INTEGER) AS record_index, received_at, body, parse_ok,
           json_extract_string(jbody, '$.MessageId') AS message_id,
           json_extract_string(jbody, '$.Timestamp') AS sent_text,
           {_time_sql("json_extract_string(jbody, '$.Timestamp')")} AS message_send_time_utc,
           {_time_sql(_attr_sql("date_utc"))} AS measurement_time_utc,
           {_attr_sql("country")} AS country_code, {_attr_sql("location")} AS location,
           {_attr_sql("city")} AS city,
           TRY_CAST(TRY_CAST({_attr_sql("latitude")} AS DECIMAL(38,18)) AS DECIMAL(8,6)) AS latitude,
           TRY_CAST(TRY_CAST({_attr_sql("longitude")} AS DECIMAL(38,18)) AS DECIMAL(9,6)) AS longitude,
           {_attr_sql("sourceType")} AS source_type, {_attr_sql("sourceName")} AS source_name,
           {_attr_sql("parameter")} AS parameter_name, {_attr_sql("unit")} AS parameter_unit,
           TRY_CAST({_attr_sql("value")} AS DOUBLE) AS parameter_value,
           ({" OR ".join(f"{_attr_sql(a)} IS NULL" for a in ingest.REQUIRED_ATTRIBUTES)}) AS attribute_missing
    FROM (SELECT *, CASE WHEN parse_ok THEN body END AS jbody FROM parsed))
SELECT *,
       CASE WHEN NOT parse_ok THEN 'malformed_json'
            WHEN message_id IS NULL OR sent_text IS NULL OR attribute_missing THEN 'missing_attribute'
            WHEN message_send_time_utc IS NULL OR measurement_time_utc IS NULL THEN 'bad_time'
            WHEN parameter_value IS NULL OR isnan(parameter_value) OR isinf(parameter_value) THEN 'bad_value'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_coordinates'
            WHEN length(country_code) > 2 OR length(message_id) > 255 OR length(location) > 255
                 OR length(city) > 255 OR length(source_type) > 255 OR length(source_name) > 255
                 OR length(parameter_name) > 255 OR length(parameter_unit) > 255 THEN 'bad_length'
       END AS reject_reason
FROM flat
"""

_READING_COLUMNS_SQL = ", ".join(READING_COLUMNS)

NORMALIZE_READINGS_SQL = f"""
SELECT batch_id, record_index, {_READING_COLUMNS_SQL} FROM ({JUDGED_NOTIFICATIONS_SQL}) WHERE parse_ok
"""

VALIDATE_READINGS_SQL = f"""
SELECT batch_id, record_index, message_id, reject_reason FROM ({JUDGED_NOTIFICATIONS_SQL})
"""

REJECT_SUMMARY_SQL = f"""
SELECT reject_reason, count(*) AS num_records FROM ({JUDGED_NOTIFICATIONS_SQL}) GROUP BY reject_reason
"""

QUARANTINED_NOTIFICATIONS_SQL = f"""
SELECT batch_id, record_index, received_at, body, reject_reason FROM ({JUDGED_NOTIFICATIONS_SQL})
WHERE reject_reason IS NOT NULL
"""

INGEST_NOTIFICATIONS_SQL = f"""
WITH kept AS (
    SELECT * FROM ({JUDGED_NOTIFICATIONS_SQL}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, batch_id, record_index) = 1)
SELECT CAST(row_number() OVER (ORDER BY received_at, batch_id, record_index) AS BIGINT) AS row,
       {_READING_COLUMNS_SQL}
FROM kept
"""

NOTIFICATION_CITY_SNAPSHOT_SQL = f"""
WITH kept AS ({INGEST_NOTIFICATIONS_SQL}),
     t AS (SELECT max(measurement_time_utc) AS as_of FROM kept)
SELECT parameter_name, city, {CITY_MEASURES_SQL}, parameter_unit,
       CAST(count(*) AS INTEGER) AS num_measurements, any_value(t.as_of) AS evaluation_time_utc
FROM kept, t
WHERE measurement_time_utc > t.as_of - INTERVAL 3 HOURS
GROUP BY parameter_name, city, parameter_unit
"""
