"""Streaming jobs over archived topics, run until the available input is done.

Each job reads ``<source_dir>/<topic>.parquet`` as a stream, runs its
streaming queries with fresh checkpoints in a new folder under the shared
checkpoint area, and returns the final state of its output tables - what a
reader of the result tables sees once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.plans.reports import ALL_REPORT_ROWS_QUERY, DEFAULT_AS_OF, REPORT_NAMES, REPORTS
from weathervane.plans.sql import BAND_PAIRS, CLASSIFIED_ALERTS, CLASSIFIED_READINGS, with_ctes
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, STATION_FEED, read_topic, stream_topic
from weathervane.sources.workspace import new_run_dir, unsorted_writes
from weathervane.streaming.fanout import fanout_table, start_fanout_streams
from weathervane.streaming.ingest import start_ingest, typed_table
from weathervane.streaming.matches import pairs_schema
from weathervane.streaming.reports import last_records
from weathervane.streaming.runner import (
    ALL_REPORTS,
    open_deployment,
    replay_reports,
    run_report_streams,
)

SINGLE_INPUT_REPORTS = (1, 2, 3, 4, 5, 6, 10)


def wide_report(rows: DataFrame, report: int) -> DataFrame:
    """One report's rows from the long layout back in the report's own columns."""
    group, metrics = REPORTS[report]
    mine = rows.where(F.col("report") == F.lit(report))
    cols = []
    for m in metrics:
        v = F.max(F.when(F.col("metric") == F.lit(m), F.col("value")))
        cols.append((v.cast("long") if m == "count" else v).alias(m))
    return mine.groupBy(F.col("group_value").alias(group)).agg(*cols)


def _spread(spark: SparkSession, source_dir: str, *topics: str) -> int | None:
    """Tasks to spread the topics' micro-batches over, or None if each topic has a file
    for every core: an archive is read in as few splits as it has files or row groups."""
    cores = spark.sparkContext.defaultParallelism
    files = min(len(read_topic(spark, source_dir, topic).inputFiles()) for topic in topics)
    return None if files >= cores else cores


def _run(spark: SparkSession, source_dir: str, name: str, reports: tuple[int, ...], as_of: str | None) -> DataFrame:
    deployment = open_deployment(spark, new_run_dir(spark, name))
    run_report_streams(
        spark,
        stream_topic(spark, source_dir, READINGS_TOPIC),
        stream_topic(spark, source_dir, ALERTS_TOPIC),
        deployment,
        as_of,
        reports,
        ingest_partitions=_spread(spark, source_dir, READINGS_TOPIC, ALERTS_TOPIC),
        keep_pairs=False,
    )
    return deployment.results.latest(spark)


def report_stream(spark: SparkSession, source_dir: str, report: int, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Final rows of one report kept up to date on streams."""
    rows = _run(spark, source_dir, f"stream-{REPORT_NAMES[report]}", (report,), as_of)
    return wide_report(rows, report)


def reading_count_by_station_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 1)


def reading_count_by_location_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 2)


def temp_range_by_station_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 3)


def temp_range_by_location_f_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 4)


def alert_count_by_station_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 5)


def alert_count_by_type_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 6)


def red_min_temp_by_station_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 7)


def recent_max_temp_by_location_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 8)


def red_min_temp_overall_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 9)


def avg_temp_by_station_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 10)


def recent_red_avg_temp_by_station_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_stream(spark, source_dir, 11)


def weather_reports_stream(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """All eleven reports on streams, each with its own sink and checkpoint;
    the final rows in the long layout."""
    return _run(spark, source_dir, "stream-weather-reports", ALL_REPORTS, as_of)


def report_updates_publish_stream(
    spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF
) -> DataFrame:
    """All eleven reports on streams that send each changed value as a keyed JSON record
    to the report's result topic; returns the last record per report, key and field."""
    deployment = open_deployment(spark, new_run_dir(spark, "stream-publish"), publish=True)
    run_report_streams(
        spark,
        stream_topic(spark, source_dir, READINGS_TOPIC),
        stream_topic(spark, source_dir, ALERTS_TOPIC),
        deployment,
        as_of,
        ingest_partitions=_spread(spark, source_dir, READINGS_TOPIC, ALERTS_TOPIC),
        keep_pairs=False,
    )
    return last_records(spark, deployment.results, deployment.run)


def reports_replay(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The single-input reports recomputed from the first record with fresh state."""
    return replay_reports(
        spark,
        stream_topic(spark, source_dir, READINGS_TOPIC),
        stream_topic(spark, source_dir, ALERTS_TOPIC),
        new_run_dir(spark, "stream-replay"),
        as_of,
        SINGLE_INPUT_REPORTS,
        ingest_partitions=_spread(spark, source_dir, READINGS_TOPIC, ALERTS_TOPIC),
    )


def alert_reading_pairs_stream(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The pairs table that the streams append to."""
    deployment = open_deployment(spark, new_run_dir(spark, "stream-pairs"))
    run_report_streams(
        spark,
        stream_topic(spark, source_dir, READINGS_TOPIC),
        stream_topic(spark, source_dir, ALERTS_TOPIC),
        deployment,
        as_of,
        (),
        ingest_partitions=_spread(spark, source_dir, READINGS_TOPIC, ALERTS_TOPIC),
        keep_pairs=True,
    )
    return spark.read.schema(pairs_schema(spark)).option("recursiveFileLookup", True).parquet(deployment.pairs)


def _ingest(spark: SparkSession, source_dir: str, topic: str, kind: str) -> DataFrame:
    root = new_run_dir(spark, f"stream-ingest-{kind}")
    raw = stream_topic(spark, source_dir, topic)
    with unsorted_writes(spark):
        start_ingest(raw, kind, f"{root}/table", f"{root}/checkpoint", partitions=_spread(spark, source_dir, topic)).awaitTermination()
    return typed_table(spark, f"{root}/table", kind)


def readings_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed readings table filled by the continuous decoder."""
    return _ingest(spark, source_dir, READINGS_TOPIC, "readings")


def alerts_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed alerts table filled by the continuous decoder."""
    return _ingest(spark, source_dir, ALERTS_TOPIC, "alerts")


def station_feed_stream_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed station events filled by the continuous decoder."""
    return _ingest(spark, source_dir, STATION_FEED, "station_feed")


def station_feed_fanout_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading and alert rows from the continuous station feed fan-out."""
    root = new_run_dir(spark, "stream-fanout")
    for q in start_fanout_streams(stream_topic(spark, source_dir, STATION_FEED), f"{root}/topics", f"{root}/checkpoint"):
        q.awaitTermination()
    return fanout_table(spark, f"{root}/topics")


# ---------------------------------------------------------------------------
# Reference SQL: the final state of the single-input report streams equals the
# batch reports over the whole input.

SINGLE_INPUT_REPORT_ROWS_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    BAND_PAIRS,
    query="SELECT * FROM (" + ALL_REPORT_ROWS_QUERY + ") r WHERE report IN (1, 2, 3, 4, 5, 6, 10)",
)
