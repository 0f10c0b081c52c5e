"""Declared schemas of the stored tables, payloads and results."""

from __future__ import annotations

from pyspark.sql import types as T

LATITUDE = T.DecimalType(8, 6)
LONGITUDE = T.DecimalType(9, 6)

# The 13 columns of a reading, in table order.
READING_FIELDS = [
    T.StructField("message_id", T.StringType()),
    T.StructField("message_send_time_utc", T.TimestampType()),
    T.StructField("measurement_time_utc", T.TimestampType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", LATITUDE),
    T.StructField("longitude", LONGITUDE),
    T.StructField("source_type", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("parameter_unit", T.StringType()),
    T.StructField("parameter_value", T.DoubleType()),
]
READING_COLUMNS = [f.name for f in READING_FIELDS]

# The recorded reading stream: the 13 reading columns plus the arrival time.
READING_STREAM = T.StructType(READING_FIELDS + [T.StructField("arrival_time_utc", T.TimestampType())])
READING_STREAM_COLUMNS = [f.name for f in READING_STREAM.fields]

# The stored reading table: a row number, then the 13 reading columns.
STORED_READING = T.StructType([T.StructField("row", T.LongType())] + READING_FIELDS)

# One city aggregate: the snapshot table row and the sliding-window result.
CITY_AGGREGATE = T.StructType([
    T.StructField("parameter_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", LATITUDE),
    T.StructField("longitude", LONGITUDE),
    T.StructField("parameter_value", T.DoubleType()),
    T.StructField("parameter_unit", T.StringType()),
    T.StructField("num_measurements", T.IntegerType()),
    T.StructField("evaluation_time_utc", T.TimestampType()),
])
CITY_AGGREGATE_COLUMNS = [f.name for f in CITY_AGGREGATE.fields]
CITY_KEYS = ["parameter_name", "city", "parameter_unit"]

# Sensor metadata: one row per (series, reference band).
SERIES_METADATA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", LATITUDE),
    T.StructField("longitude", LONGITUDE),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("reference_value_lower", T.DoubleType()),
    T.StructField("reference_value_upper", T.DoubleType()),
    T.StructField("reference_color", T.StringType()),
])
SERIES_METADATA_COLUMNS = [f.name for f in SERIES_METADATA.fields]

# Header of the metadata CSV file, longitude before latitude.
SERIES_METADATA_CSV_HEADER = [
    "series-id", "location-id", "location-name", "longitude", "latitude", "phenomenon",
    "reference-value-lower", "reference-value-upper", "reference-value-color",
]

# Classified series status: the history and current tables.
SERIES_STATUS = T.StructType([
    T.StructField("measurement_fetch_time_utc", T.TimestampType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", LATITUDE),
    T.StructField("longitude", LONGITUDE),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("parameter_value", T.DoubleType()),
    T.StructField("num_measurements", T.IntegerType()),
    T.StructField("reference_value_lower", T.DoubleType()),
    T.StructField("reference_value_upper", T.DoubleType()),
    T.StructField("reference_color", T.StringType()),
])
SERIES_STATUS_COLUMNS = [f.name for f in SERIES_STATUS.fields]

# Stored inputs as they are received.
NOTIFICATION_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(T.StructType([T.StructField("body", T.StringType())]))),
])

# A notification body.  Attribute values are read as text; JSON numbers are
# recovered with their written digits by the notification reader.
NOTIFICATION_BODY = T.StructType([
    T.StructField("MessageId", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("MessageAttributes", T.MapType(
        T.StringType(),
        T.StructType([T.StructField("Type", T.StringType()), T.StructField("Value", T.StringType())]),
    )),
])

AGGREGATE_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("eventID", T.StringType()),
        T.StructField("kinesis", T.StructType([
            T.StructField("partitionKey", T.StringType()),
            T.StructField("sequenceNumber", T.StringType()),
            T.StructField("data", T.StringType()),
        ])),
    ]))),
])

# The decoded window result carried by an aggregate record.
AGGREGATE_PAYLOAD = T.StructType([
    T.StructField("parameter_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("parameter_value", T.DoubleType()),
    T.StructField("parameter_unit", T.StringType()),
    T.StructField("num_measurements", T.LongType()),
    T.StructField("evaluation_time_utc", T.StringType()),
])

SERIES_LISTING = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])
SERIES_DETAILS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A stored catalog detail document.  Bounds may be numbers or numeric text,
# so they are read as text and cast afterwards.
SERIES_DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("uom", T.StringType()),
    T.StructField("station", T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("label", T.StringType()),
        ])),
        T.StructField("geometry", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.StringType())),
        ])),
    ])),
    T.StructField("parameters", T.StructType([
        T.StructField("phenomenon", T.StructType([T.StructField("label", T.StringType())])),
    ])),
    T.StructField("statusIntervals", T.ArrayType(T.StructType([
        T.StructField("lower", T.StringType()),
        T.StructField("upper", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
    ]))),
])

SERIES_VALUES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("timespan", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Series payload: series id -> {"values": [{"timestamp": epoch ms, "value": x}]}.
SERIES_PAYLOAD = T.MapType(T.StringType(), T.StructType([
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]))),
]))

SERIES_SAMPLE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("sample_time", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

API_RESULTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# One measurement-API result.  Leaf fields are flattened with '_' joins.
API_RESULT = T.StructType([
    T.StructField("locationId", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("date", T.StructType([
        T.StructField("utc", T.StringType()),
        T.StructField("local", T.StringType()),
    ])),
    T.StructField("unit", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("isMobile", T.BooleanType()),
    T.StructField("isAnalysis", T.BooleanType()),
    T.StructField("entity", T.StringType()),
    T.StructField("sensorType", T.StringType()),
    T.StructField("averagingPeriod", T.StructType([
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ])),
])
API_RESPONSE = T.StructType([T.StructField("results", T.ArrayType(API_RESULT))])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("clicked_at", T.TimestampType()),
    T.StructField("phenomenon_label", T.StringType()),
    T.StructField("click", T.StringType()),
])

TABLES = {
    "readings": READING_STREAM,
    "notifications": NOTIFICATION_BATCH,
    "aggregate_batches": AGGREGATE_BATCH,
    "series_listing": SERIES_LISTING,
    "series_details": SERIES_DETAILS,
    "series_values": SERIES_VALUES,
    "api_results": API_RESULTS,
    "probes": PROBES,
}
