"""Jobs for the network's operators: alert incidents, sensor bias and a forecast.

Each job first reduces records to one row per station and stretch of time, so a station
that holds a large part of all records costs no task more than its number of hours.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.operators.band import BAND_SECONDS
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.operators.filters import alerts_of_type
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, read_topic
from weathervane.sources.workspace import written

LOG = logging.getLogger(__name__)
SECOND = 1_000_000
HOUR = 3600 * SECOND
FORECAST_FROM = "2026-03-14T00:00:00"


def _block(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("long")


def alert_incidents(alerts: DataFrame, readings: DataFrame, gap_hours: float = 2) -> DataFrame:
    """Runs of a station's red alerts that follow each other by at most the gap, with the
    temperature range from 10 seconds before the first to 10 seconds after the last.

    Alerts in one stretch of half the gap always belong together, so only the first and
    last of each stretch are put in order.
    """
    gap, band = round(gap_hours * HOUR), BAND_SECONDS * SECOND
    red = alerts_of_type(alerts).where("station_id is not null").select("station_id", F.unix_micros("ts").alias("t"))
    parts = red.groupBy("station_id", _block(F.col("t"), max(1, gap // 2)).alias("part")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("n")
    )
    order = Window.partitionBy("station_id").orderBy("part")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(order))
    incidents = numbered.groupBy("station_id", "incident").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("alerts")
    )
    low, high = F.col("started") - band, F.col("ended") + band
    hours = incidents.withColumn("hour", F.explode(F.sequence(_block(low, HOUR), _block(high, HOUR))))
    measured = readings.where("station_id is not null").select(
        F.col("station_id").alias("key"), F.unix_micros("ts").alias("t"), "temperature"
    ).withColumn("its_hour", _block(F.col("t"), HOUR))
    during = (F.col("station_id") == F.col("key")) & (F.col("hour") == F.col("its_hour")) & F.col("t").between(low, high)
    ranges = hours.join(measured, during).groupBy("station_id", "incident").agg(
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")
    )
    times = [F.timestamp_micros(c).alias(c) for c in ("started", "ended")]
    return incidents.join(ranges, ["station_id", "incident"], "left").select("station_id", *times, "alerts", "min_temp", "max_temp")


def red_alert_incidents(spark: SparkSession, source_dir: str, gap_hours: float = 2) -> DataFrame:
    """Each station's red alerts joined into incidents."""
    alerts = decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC))
    readings = decode_readings(read_topic(spark, source_dir, READINGS_TOPIC))
    return written(alert_incidents(alerts, readings, gap_hours), "red-alert-incidents")


def sensor_bias(readings: DataFrame) -> DataFrame:
    """How much warmer each station measures than the others at its location: the median
    over all hours of its hourly mean less the mean of the others' hourly means."""
    hour = _block(F.unix_micros("ts"), HOUR).alias("hour")
    means = readings.where("station_id is not null").groupBy("station_id", "location", hour).agg(F.avg("temperature").alias("mean"))
    place = means.groupBy("location", "hour").agg(F.sum("mean").alias("total"), F.count("*").alias("stations"))
    others = (F.col("total") - F.col("mean")) / (F.col("stations") - 1)
    compared = means.join(place.where("stations > 1"), ["location", "hour"]).withColumn("difference", F.col("mean") - others)
    return compared.groupBy("station_id", "location").agg(F.count("*").alias("hours"), F.median("difference").alias("bias"))


def station_sensor_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's constant difference from the others at its location."""
    return written(sensor_bias(decode_readings(read_topic(spark, source_dir, READINGS_TOPIC))), "station-sensor-bias")


def hourly_forecast(readings: DataFrame, as_of: str) -> DataFrame:
    """A temperature for each station and each of the 24 hours from ``as_of`` on.

    All stations share the course of a day, the median difference of each hour's readings
    from the mean of their station's usual hours. A station's own level is the median of its readings less
    that course, so one with few readings, all at night, is not forecast too cold. Medians keep glitches out.
    """
    start = F.lit(f"{as_of}Z").cast("timestamp")
    hour_of_day = (_block(F.unix_micros("ts"), HOUR) % 24).alias("hour_of_day")
    # The number of rows here depends on distinct temperatures, not on readings.
    past = readings.where(F.col("station_id").isNotNull() & (F.col("ts") < start)).groupBy("station_id", hour_of_day, "temperature")
    past = past.agg(F.count("*").alias("n"))
    median = lambda value: F.percentile(value, F.lit(0.5), F.col("n"))
    usual = past.groupBy("station_id", "hour_of_day").agg(median(F.col("temperature")).alias("usual"))
    middle = usual.groupBy("station_id").agg(F.avg("usual").alias("middle"))
    off = F.round(F.col("temperature") - F.col("middle"), 2)
    course = past.join(middle, "station_id").groupBy("hour_of_day").agg(median(off).alias("course"))
    level = past.join(course, "hour_of_day").groupBy("station_id").agg(median(F.col("temperature") - F.col("course")).alias("level"))
    first = _block(F.unix_micros(start), HOUR)
    hours = level.select("station_id", "level", F.explode(F.sequence(first, first + 23)).alias("hour"))
    hours = hours.withColumn("hour_of_day", F.col("hour") % 24).join(course, "hour_of_day", "left")
    temperature = F.col("level") + F.coalesce("course", F.lit(0.0))
    return hours.select("station_id", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), temperature.alias("temperature"))


def forecast_errors(forecast: DataFrame, readings: DataFrame, as_of: str) -> tuple[float | None, float | None]:
    """The median absolute error of a forecast over the readings of its hours, and that of
    each station's earlier median; null where there are no such readings."""
    start = F.lit(f"{as_of}Z").cast("timestamp")
    middle = readings.where(F.col("ts") < start).groupBy("station_id").agg(F.median("temperature").alias("middle"))
    hour = F.timestamp_micros(_block(F.unix_micros("ts"), HOUR) * HOUR)
    known = forecast.withColumnRenamed("temperature", "expected").join(middle, "station_id")
    errors = readings.withColumn("hour", hour).join(known, ["station_id", "hour"])
    error = lambda c: F.percentile(F.round(F.abs(F.col("temperature") - F.col(c)), 3), F.lit(0.5))
    return tuple(errors.agg(error("expected"), error("middle")).first())


def temperature_forecast(spark: SparkSession, source_dir: str, as_of: str = FORECAST_FROM) -> DataFrame:
    """Each station's temperature for every hour of the day from ``as_of`` on; logs how far
    it and the stations' medians are off where that day's readings exist already."""
    readings = decode_readings(read_topic(spark, source_dir, READINGS_TOPIC))
    forecast = written(hourly_forecast(readings, as_of), "temperature-forecast")
    LOG.info("median error of the forecast and of the stations' medians: %s, %s", *forecast_errors(forecast, readings, as_of))
    return forecast
