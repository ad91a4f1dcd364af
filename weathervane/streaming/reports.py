"""The eleven reports kept up to date on streams.

* Reports 1 to 6 and 10 are streaming aggregates over the typed readings or
  alerts, emitted in update mode. Their state is one small row per group and
  never expires; late records count because nothing is watermarked.
* Reports 7, 8, 9 and 11 follow a band join and run in two stages: alerts and
  readings are matched batch by batch (:mod:`weathervane.streaming.matches`),
  which appends small statistics to a table, and a second stream aggregates that.

Every query has its own checkpoint and writes its updates to a
:class:`~weathervane.streaming.results.ResultsTable`.

Report state is one small row per station, location or type - bounded by the
number of groups, not by the input - so it stays in executor memory (the default
provider), which commits far faster than RocksDB. The provider a query starts with
is recorded in its checkpoint and kept on every restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathervane.operators.aggregates import count_by, mean_by, temp_range_by
from weathervane.plans.reports import REPORT_NAMES, as_report_rows, encode_report_rows
from weathervane.schemas import REPORT_COLUMNS
from weathervane.sources.workspace import setting
from weathervane.streaming.matches import STATISTICS, joined_reports_of_statistics, pairs_schema, statistics_of_pair
from weathervane.streaming.results import ResultsTable

MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

READING_REPORTS = (1, 2, 3, 4, 10)
ALERT_REPORTS = (5, 6)
JOINED_REPORTS = (7, 8, 9, 11)


def single_input_report(typed: DataFrame, report: int) -> DataFrame:
    """Aggregate of one single-input report over typed readings or alerts; the
    same builders serve tables and streams."""
    builders: dict[int, Callable[[DataFrame], DataFrame]] = {
        1: lambda d: count_by(d, "station"),
        2: lambda d: count_by(d, "location"),
        3: lambda d: temp_range_by(d, "station"),
        4: lambda d: temp_range_by(d, "location", fahrenheit=True),
        5: lambda d: count_by(d, "station"),
        6: lambda d: count_by(d, "type"),
        10: lambda d: mean_by(d, "station"),
    }
    return builders[report](typed)


def publish_changes(spark: SparkSession, results: ResultsTable, report: int, tag: str, batch_id: int) -> None:
    """Appends a keyed JSON record to the report's topic for every value that a merged
    batch has changed. A retried batch replaces its own records."""
    new = results.updates(spark, tag).where((F.col("report") == report) & (F.col("batch") == batch_id)).drop("batch")
    old = results.values(spark, tag, report, before=batch_id).withColumnRenamed("value", "old")
    same = [new[c].eqNullSafe(old[c]) for c in ("group_value", "metric")]
    changed = new.join(old, [*same, new["value"].eqNullSafe(old["old"])], "left_anti")
    records = encode_report_rows(changed).withColumn("batch", F.lit(batch_id).cast("long"))
    writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("report", "batch").parquet(f"{results.topics}/run={tag}")


def last_records(spark: SparkSession, results: ResultsTable, tag: str) -> DataFrame:
    """The last record sent per report, key and result field."""
    columns = "key string, field string, value string, report int, batch long"
    sent = spark.read.schema(columns).parquet(f"{results.topics}/run={tag}")
    return sent.groupBy("report", "key", "field").agg(F.max_by("value", "batch").alias("value"))


def _start_update_stream(
    aggregate: DataFrame,
    report: int,
    results: ResultsTable,
    tag: str,
    checkpoint_dir: str,
    trigger: dict | None,
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        results.merge_batch(as_report_rows(report, batch), tag, batch_id)
        if results.topics is not None:
            publish_changes(aggregate.sparkSession, results, report, tag, batch_id)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{REPORT_NAMES[report]}-{tag}")
        .trigger(**(trigger or {"availableNow": True}))
    )
    with setting(aggregate.sparkSession, _PROVIDER_CONF, MEMORY_PROVIDER):
        return writer.start()


def start_report_stream(
    typed_stream: DataFrame,
    report: int,
    results: ResultsTable,
    tag: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one single-input report up to date from a typed readings or alerts stream."""
    return _start_update_stream(
        single_input_report(typed_stream, report), report, results, tag, checkpoint_dir, trigger
    )


def start_joined_report_stream(
    spark: SparkSession,
    statistics_dir: str,
    late_pairs_dir: str,
    report: int,
    results: ResultsTable,
    tag: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Second stage: keep one joined report up to date from the statistics of the matched
    batches and from the table of late pairs."""
    statistics = spark.readStream.schema(STATISTICS).option("recursiveFileLookup", True).parquet(statistics_dir)
    late = statistics_of_pair(spark.readStream.schema(pairs_schema(spark)).parquet(late_pairs_dir))
    aggregate = joined_reports_of_statistics(statistics.unionByName(late))[report]
    return _start_update_stream(aggregate, report, results, tag, checkpoint_dir, trigger)


def latest_rows(spark: SparkSession, results: ResultsTable, reports: tuple[int, ...] | None = None) -> DataFrame:
    rows = results.latest(spark)
    if reports is not None:
        rows = rows.where(F.col("report").isin(list(reports)))
    return rows.select(*REPORT_COLUMNS)


def start_update_merge_stream(
    updates_stream: DataFrame,
    results: ResultsTable,
    tag: str,
    checkpoint_dir: str,
    order: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge a stream of report updates (long layout plus an ``order`` column)
    into a results table; within a micro-batch the last update per key wins,
    and a retried batch replaces its own earlier write."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        results.merge_batch(batch, tag, batch_id, order=order)

    return (
        updates_stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
