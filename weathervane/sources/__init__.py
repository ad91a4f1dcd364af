"""Record logs, the station table, result tables and job folders."""

from weathervane.sources.records import (
    ALERTS_TOPIC,
    READINGS_TOPIC,
    STATION_FEED,
    STATION_TABLE,
    read_kafka,
    read_records,
    read_stations,
    read_topic,
    stream_topic,
    table_path,
    write_kafka,
    write_records,
)
from weathervane.sources.workspace import new_run_dir, shared_dir

__all__ = [
    "ALERTS_TOPIC",
    "READINGS_TOPIC",
    "STATION_FEED",
    "STATION_TABLE",
    "read_kafka",
    "read_records",
    "read_stations",
    "read_topic",
    "stream_topic",
    "table_path",
    "write_kafka",
    "write_records",
    "new_run_dir",
    "shared_dir",
]
