"""The reports on recent alerts as they stood at every full hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.operators.aggregates import mean
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans.reports import DEFAULT_AS_OF, alert_reading_pairs_of
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, read_topic
from weathervane.sources.workspace import written

HOUR = 3_600_000_000
LOOKBACK_HOURS = 2


def _hours_up(micros: Column) -> Column:
    """The first full hour that is not before a time, counted from 1970."""
    return F.floor((micros + F.lit(HOUR - 1)) / F.lit(HOUR)).cast("long")


def recent_reports_at_hours(readings: DataFrame, alerts: DataFrame, as_of: str) -> DataFrame:
    """Reports 8 and 11 at all full hours up to ``as_of``: moment, report, group_value, value.

    A pair counts from the first full hour at which both its records have happened until its
    alert is two hours old. Pairs with the same first and last hour are added
    up per group before they are spread over their hours.
    """
    dated = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', alert_date)")
    end = F.floor(F.unix_micros(F.lit(f"{as_of}Z").cast("timestamp")) / F.lit(HOUR)).cast("long")
    pairs = alert_reading_pairs_of(readings, alerts, as_of).select(
        "station",
        "location",
        "temperature",
        "is_red",
        _hours_up(F.greatest(F.unix_micros("alert_ts"), F.unix_micros("reading_ts"))).alias("first"),
        F.least(_hours_up(dated) + F.lit(LOOKBACK_HOURS - 1), end).alias("last"),
    ).where("first <= last")
    entry = lambda report, group: F.struct(F.lit(report).alias("report"), F.col(group).alias("group_value"))
    entries = F.when(F.col("is_red"), F.array(entry(8, "location"), entry(11, "station"))).otherwise(F.array(entry(8, "location")))
    t = F.col("temperature")
    spans = pairs.select("temperature", "first", "last", F.inline(entries)).groupBy("report", "group_value", "first", "last").agg(
        F.count("*").alias("n"), F.sum(t).alias("total"), F.min(t).alias("lo"), F.max(t).alias("hi")
    )
    hours = spans.withColumn("hour", F.explode(F.sequence("first", "last")))
    average = mean(F.sum("total") / F.sum("n"), F.min("lo"), F.max("hi"))
    return hours.groupBy("hour", "report", "group_value").agg(
        F.when(F.col("report") == 8, F.max("hi")).otherwise(average).alias("value")
    ).select(F.timestamp_micros(F.col("hour") * F.lit(HOUR)).alias("moment"), "report", "group_value", "value")


def recent_reports_by_hour(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The highest reading near recent alerts per location and the mean reading near recent
    red alerts per station, at every full hour."""
    readings = decode_readings(read_topic(spark, source_dir, READINGS_TOPIC))
    alerts = decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC))
    return written(recent_reports_at_hours(readings, alerts, as_of), "recent-reports-by-hour")
