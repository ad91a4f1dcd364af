"""Schemas of the raw record logs and of the typed tables decoded from them."""

from pyspark.sql import types as T

# A record as it sits in a message-log topic: text key and value, record time,
# and its position in the log.
RAW_RECORD = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)

RAW_COLUMNS = ["log_partition", "log_offset", "key", "value", "ts"]

# The operational database's station table.
STATIONS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

STATION_EVENTS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("alert_date", T.TimestampNTZType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Long layout shared by every report: one row per report, group and result field.
REPORT_ROWS = T.StructType(
    [
        T.StructField("report", T.IntegerType()),
        T.StructField("group_value", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS.fields]
ALERT_COLUMNS = [f.name for f in ALERTS.fields]
STATION_EVENT_COLUMNS = [f.name for f in STATION_EVENTS.fields]
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]
REPORT_COLUMNS = [f.name for f in REPORT_ROWS.fields]
