"""Continuous fan-out of the station feed into the readings and alerts topics.

Each valid station feed record becomes one reading record and one alert record. Each
topic has its own stream with the exactly-once file sink: after stops and restarts each
feed record has given exactly one record to either topic, and because the simulated
values derive from the feed record itself, both streams agree on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathervane.operators.decode import decode_station_feed
from weathervane.plans.stations import FANOUT_TOPICS, fanout_records, fanout_rows
from weathervane.sources.records import read_topic, table_path

FIELDS = "station string, location string, temperature string, type string, date string"


def start_fanout_streams(
    feed_raw_stream: DataFrame, topics_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Starts a stream into the readings topic and one into the alerts topic of a folder."""
    rows = fanout_rows(decode_station_feed(feed_raw_stream))
    return [
        fanout_records(rows, kind)
        .writeStream.format("parquet")
        .option("path", table_path(topics_dir, topic))
        .option("checkpointLocation", f"{checkpoint_dir}/{topic}")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        for kind, topic in FANOUT_TOPICS.items()
    ]


def fanout_table(spark: SparkSession, topics_dir: str) -> DataFrame:
    """All fan-out rows in the topics so far, with the fields of their records."""

    def rows(kind: str, topic: str) -> DataFrame:
        records = read_topic(spark, topics_dir, topic).withColumn("fields", F.from_json("value", FIELDS))
        position = ["log_partition", "log_offset", "ts"]
        return records.select(F.lit(kind).alias("kind"), *position, F.col("key").alias("station_id"), "fields.*")

    readings, alerts = (rows(kind, topic) for kind, topic in FANOUT_TOPICS.items())
    return readings.unionByName(alerts)
