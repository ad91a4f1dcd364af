"""Decode jobs: typed tables, quarantines and the validation summary.

Each function takes a session and the folder that holds the archived topics
(``<source_dir>/<topic>.parquet``). Typed tables and quarantines are written to
a new run folder in one pass and returned from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.operators.decode import (
    classify_alerts,
    classify_readings,
    classify_station_feed,
    decode_alerts,
    decode_readings,
    decode_station_feed,
)
from weathervane.plans.sql import (
    CLASSIFIED_ALERTS,
    CLASSIFIED_READINGS,
    CLASSIFIED_STATION_FEED,
    with_ctes,
)
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, STATION_FEED, read_topic
from weathervane.sources.workspace import new_run_dir, unsorted_writes, written
from weathervane.streaming.ingest import classified_with_status, quarantine_table, typed_table

KINDS = {READINGS_TOPIC: "readings", ALERTS_TOPIC: "alerts", STATION_FEED: "station_feed"}


def _decoded(spark: SparkSession, source_dir: str, topic: str) -> str:
    """The new folder that holds a topic's typed table and its quarantine."""
    out = new_run_dir(spark, f"{topic}-decoded")
    write_decoded_topic(spark, source_dir, topic, out)
    return out


def readings_decode(spark: SparkSession, source_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed readings: one row per valid reading record, repeats included."""
    if on_error != "drop":
        return written(decode_readings(read_topic(spark, source_dir, READINGS_TOPIC), on_error), f"{READINGS_TOPIC}-typed")
    return typed_table(spark, _decoded(spark, source_dir, READINGS_TOPIC), KINDS[READINGS_TOPIC])


def alerts_decode(spark: SparkSession, source_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed alerts: one row per valid alert record, repeats included."""
    if on_error != "drop":
        return written(decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC), on_error), f"{ALERTS_TOPIC}-typed")
    return typed_table(spark, _decoded(spark, source_dir, ALERTS_TOPIC), KINDS[ALERTS_TOPIC])


def station_feed_decode(spark: SparkSession, source_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed station events keyed by the payload's station id."""
    if on_error != "drop":
        return written(decode_station_feed(read_topic(spark, source_dir, STATION_FEED), on_error), f"{STATION_FEED}-typed")
    return typed_table(spark, _decoded(spark, source_dir, STATION_FEED), KINDS[STATION_FEED])


def bad_reading_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of reading records that cannot be decoded, with the reason."""
    return quarantine_table(spark, _decoded(spark, source_dir, READINGS_TOPIC), KINDS[READINGS_TOPIC])


def bad_alert_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of alert records that cannot be decoded, with the reason."""
    return quarantine_table(spark, _decoded(spark, source_dir, ALERTS_TOPIC), KINDS[ALERTS_TOPIC])


def bad_station_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of station feed records that cannot be decoded, with the reason."""
    return quarantine_table(spark, _decoded(spark, source_dir, STATION_FEED), KINDS[STATION_FEED])


def write_decoded_topic(spark: SparkSession, source_dir: str, topic: str, out_dir: str) -> None:
    """Decode an archived topic once into ``out_dir``: the typed table and the
    quarantine are the ``status=valid`` and ``status=bad`` partitions of one
    write, read back with :func:`weathervane.streaming.ingest.typed_table` and
    :func:`~weathervane.streaming.ingest.quarantine_table` (the same layout the
    continuous decoder keeps)."""
    rows = classified_with_status(read_topic(spark, source_dir, topic), KINDS[topic])
    with unsorted_writes(spark):
        rows.write.partitionBy("status").parquet(out_dir)


def validation_summary(classified: dict[str, DataFrame], on_error: str = "drop") -> DataFrame:
    """Bad-record counts per source and reason, with each source's row count.

    All sources are aggregated in one job (partial counts per task, a few rows
    shuffled). With ``on_error="fail"`` the job raises as soon as a bad-record
    row exists.
    """
    parts = [df.select(F.lit(name).alias("source"), "reason") for name, df in classified.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_source = Window.partitionBy("source")
    summary = counts.select(
        "source",
        "reason",
        F.col("n").alias("bad_records"),
        F.sum("n").over(per_source).alias("total_records"),
    ).where(F.col("reason").isNotNull())
    if on_error == "fail":
        message = F.concat(
            F.lit("invalid input: "), F.col("bad_records").cast("string"), F.lit(" "),
            F.col("source"), F.lit(" records with "), F.col("reason"),
        )
        summary = summary.where(F.raise_error(message).isNull())
    return summary


def record_validation_summary(spark: SparkSession, source_dir: str, on_error: str = "drop") -> DataFrame:
    """Bad records per input topic and reason; fails the run in ``fail`` mode."""
    return validation_summary(
        {
            STATION_FEED: classify_station_feed(read_topic(spark, source_dir, STATION_FEED)),
            READINGS_TOPIC: classify_readings(read_topic(spark, source_dir, READINGS_TOPIC)),
            ALERTS_TOPIC: classify_alerts(read_topic(spark, source_dir, ALERTS_TOPIC)),
        },
        on_error,
    )


READINGS_DECODE_SQL = with_ctes(CLASSIFIED_READINGS, query="SELECT * FROM valid_readings")

ALERTS_DECODE_SQL = with_ctes(CLASSIFIED_ALERTS, query="SELECT * FROM valid_alerts")

STATION_FEED_DECODE_SQL = with_ctes(
    CLASSIFIED_STATION_FEED,
    query="""SELECT log_partition, log_offset, ts, station_id, station, location
             FROM feed_classified WHERE reason IS NULL""",
)

BAD_READING_RECORDS_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""SELECT log_partition, log_offset, key, value, ts, reason
             FROM readings_classified WHERE reason IS NOT NULL""",
)

BAD_ALERT_RECORDS_SQL = with_ctes(
    CLASSIFIED_ALERTS,
    query="""SELECT log_partition, log_offset, key, value, ts, reason
             FROM alerts_classified WHERE reason IS NOT NULL""",
)

BAD_STATION_FEED_RECORDS_SQL = with_ctes(
    CLASSIFIED_STATION_FEED,
    query="""SELECT log_partition, log_offset, key, value, ts, reason
             FROM feed_classified WHERE reason IS NOT NULL""",
)

RECORD_VALIDATION_SUMMARY_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    CLASSIFIED_STATION_FEED,
    query="""
    SELECT source, reason, bad_records, total_records FROM (
        SELECT source, reason, count(*) AS bad_records,
               sum(count(*)) OVER (PARTITION BY source) AS total_records
        FROM (
            SELECT 'station_feed' AS source, reason FROM feed_classified
            UNION ALL SELECT 'standard_weather', reason FROM readings_classified
            UNION ALL SELECT 'weather_alerts', reason FROM alerts_classified
        ) u
        GROUP BY source, reason
    ) s
    WHERE reason IS NOT NULL""",
)
