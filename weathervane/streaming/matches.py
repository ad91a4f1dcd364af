"""Alerts and readings matched as they arrive, within a time band.

Each micro-batch is joined as a table: its new records with each other, and with the
earlier ones that records on time can still meet. These are kept beside the stream, a
band and an allowed delay behind the newest record, so they stay few however long the
stream runs. For the joined reports, a batch leaves statistics per station and location.
They come from counts of alerts per reading, without any pairs, so their cost follows
the records alone. The pairs themselves are written where a deployment keeps them.

Every table of a batch appears as a whole, and only once: a batch that is tried again
leaves the tables that it has finished as they are.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathervane.operators.aggregates import mean
from weathervane.operators.band import BAND_SECONDS, band_match_counts
from weathervane.operators.filters import RED, is_recent, is_type
from weathervane.operators.lateness import DEFAULT_DELAY_SECONDS
from weathervane.plans.reports import alert_reading_pairs_of
from weathervane.schemas import ALERT_COLUMNS, ALERTS, READING_COLUMNS, READINGS
from weathervane.sources.workspace import write_once

LOG = logging.getLogger(__name__)
KEPT = (
    "is_alert boolean, log_partition int, log_offset long, ts timestamp, station_id string, station string, "
    "location string, temperature double, type string, alert_date timestamp_ntz"
)
STATISTICS = (
    "station string, location string, red_lo double, recent_hi double, "
    "both_total double, both_n long, both_lo double, both_hi double"
)


def pairs_schema(spark: SparkSession):
    """Schema of the pairs table."""
    return alert_reading_pairs_of(spark.createDataFrame([], READINGS), spark.createDataFrame([], ALERTS), None).schema


def _statistics(matched: DataFrame) -> DataFrame:
    """Per station and location, what the joined reports need of readings with the number
    of red, recent, and both red and recent alerts near them."""
    t, both = F.col("temperature"), F.col("n_both") > 0
    return matched.groupBy("station", "location").agg(
        F.min(F.when(F.col("n_red") > 0, t)).alias("red_lo"),
        F.max(F.when(F.col("n_recent") > 0, t)).alias("recent_hi"),
        F.sum(F.when(both, t * F.col("n_both"))).alias("both_total"),
        F.sum("n_both").alias("both_n"),
        F.min(F.when(both, t)).alias("both_lo"),
        F.max(F.when(both, t)).alias("both_hi"),
    )


def statistics_of_pair(pairs: DataFrame) -> DataFrame:
    """One row of statistics for each pair."""
    t, both = F.col("temperature"), F.col("is_red") & F.col("is_recent")
    return pairs.select(
        "station",
        "location",
        F.when(F.col("is_red"), t).alias("red_lo"),
        F.when(F.col("is_recent"), t).alias("recent_hi"),
        F.when(both, t).alias("both_total"),
        both.cast("long").alias("both_n"),
        F.when(both, t).alias("both_lo"),
        F.when(both, t).alias("both_hi"),
    )


def joined_reports_of_statistics(statistics: DataFrame) -> dict[int, DataFrame]:
    """Reports 7, 8, 9 and 11 from the statistics of all batches; each pair weighs once."""
    red = statistics.where(F.col("red_lo").isNotNull())
    average = mean(F.sum("both_total") / F.sum("both_n"), F.min("both_lo"), F.max("both_hi"))
    return {
        7: red.groupBy("station").agg(F.min("red_lo").alias("minTemperature")),
        8: statistics.where(F.col("recent_hi").isNotNull()).groupBy("location").agg(F.max("recent_hi").alias("maxTemp")),
        9: red.groupBy(F.lit(RED).alias("type")).agg(F.min("red_lo").alias("minTemp")),
        11: statistics.where(F.col("both_n") > 0).groupBy("station").agg(average.alias("averageTemp")),
    }


def _on_time_after(records: DataFrame, delay_seconds: int):
    """The moment after which further records are on time: the delay behind the topic
    that is less far. None before both topics have records."""
    newest = [r.newest for r in records.groupBy("is_alert").agg(F.max("ts").alias("newest")).collect()]
    return min(newest) - timedelta(seconds=delay_seconds + 1) if len(newest) == 2 else None


def start_match_stream(
    alerts_stream: DataFrame,
    readings_stream: DataFrame,
    statistics_dir: str,
    pairs_dir: str | None,
    kept_dir: str,
    checkpoint_dir: str,
    as_of: str | None,
    trigger: dict | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> StreamingQuery:
    """Matches typed alerts and readings; appends statistics, and pairs if they have a folder.

    Records up to ``delay_seconds`` behind the newest one join; by default that is the
    band's full width and a second. Pairs of later records are missing until
    :func:`~weathervane.streaming.repair.repair_late_pairs` adds them. An alert's recency
    is decided when it is joined, with the clock of ``as_of`` (now, when not given).
    """
    spark = alerts_stream.sparkSession
    both = readings_stream.withColumn("is_alert", F.lit(False)).unionByName(
        alerts_stream.withColumn("is_alert", F.lit(True)), allowMissingColumns=True
    )

    def match(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.withColumn("new", F.lit(True))
        earlier = session.createDataFrame([], KEPT)
        if batch_id:
            earlier = session.read.schema(KEPT).parquet(f"{kept_dir}/batch={batch_id - 1}").select(*earlier.columns)
        after = _on_time_after(earlier, delay_seconds)
        if after is not None:
            late = new.where(F.col("ts") <= F.lit(after)).count()
            new = new.where(F.col("ts") > F.lit(after))
            if late:
                LOG.warning("%d records came too late to be matched; repair_late_pairs adds their pairs", late)
        records = new.unionByName(earlier.withColumn("new", F.lit(False)))
        next_after = _on_time_after(records, delay_seconds)
        reach = F.lit(True) if next_after is None else F.col("ts") >= F.lit(next_after - timedelta(seconds=BAND_SECONDS))
        write_once(records.where(reach).select(*earlier.columns), f"{kept_dir}/batch={batch_id}")

        readings, alerts = records.where("not is_alert"), records.where("is_alert")
        # A new reading meets all alerts, an earlier one only those that are new.
        sides = [
            (readings.where("new").select(*READING_COLUMNS), alerts.select(*ALERT_COLUMNS)),
            (readings.where("not new").select(*READING_COLUMNS), alerts.where("new").select(*ALERT_COLUMNS)),
        ][: 2 if batch_id else 1]
        flags = {"n_red": is_type(RED), "n_recent": is_recent(as_of), "n_both": is_type(RED) & is_recent(as_of)}
        matched = [band_match_counts(r, a, flags).where("n_red > 0 or n_recent > 0") for r, a in sides]
        write_once(_statistics(matched[0].unionByName(matched[-1]) if batch_id else matched[0]), f"{statistics_dir}/batch={batch_id}")
        if pairs_dir is not None:
            pairs = [alert_reading_pairs_of(r, a, as_of) for r, a in sides]
            write_once(pairs[0].unionByName(pairs[-1]) if batch_id else pairs[0], f"{pairs_dir}/batch={batch_id}")

    return (
        both.where(F.col("station_id").isNotNull())
        .writeStream.foreachBatch(match)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
