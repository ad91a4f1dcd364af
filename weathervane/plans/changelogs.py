"""Report changelogs on tables, and log lateness per partition.

A continuously updated report emits, after each record, the new value for the
record's group. On a table the same changelog is a running aggregate in record
order (record time, then log partition, then offset); the last row per group
equals the report over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.functions.formatting import to_fahrenheit
from weathervane.operators.aggregates import MAX_SEED, MIN_SEED
from weathervane.operators.changelog import CHUNK_SECONDS, Running, running_aggregates, time_chunk
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.operators.lateness import DEFAULT_DELAY_SECONDS, lateness_by_partition
from weathervane.plans.sql import CLASSIFIED_ALERTS, CLASSIFIED_READINGS, with_ctes
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, read_records, read_topic, table_path

RECORD_ORDER = ["ts", "log_partition", "log_offset"]


def station_running_stats_of(
    readings: DataFrame, chunk_seconds: int = CHUNK_SECONDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """After each reading: its station's running count, seeded range and mean.
    ``keep`` names further columns of the readings to return."""
    t = readings.select(*dict.fromkeys([*RECORD_ORDER, *keep, "station", "temperature"]))
    out = running_aggregates(
        t,
        group=["station"],
        order=RECORD_ORDER,
        chunk=time_chunk("ts", chunk_seconds),
        aggs={
            "running_count": Running("count"),
            "_lo": Running("min", "temperature"),
            "_hi": Running("max", "temperature"),
            "_sum": Running("sum", "temperature"),
        },
    )
    return out.select(
        "log_partition",
        "log_offset",
        *keep,
        "station",
        "running_count",
        F.least(F.col("_lo"), F.lit(MIN_SEED)).alias("running_min_temp"),
        F.greatest(F.col("_hi"), F.lit(MAX_SEED)).alias("running_max_temp"),
        (F.col("_sum") / F.col("running_count")).alias("running_avg_temp"),
    )


def location_running_stats_of(
    readings: DataFrame, chunk_seconds: int = CHUNK_SECONDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """After each reading: its location's running count and seeded Fahrenheit range.
    ``keep`` names further columns of the readings to return."""
    t = readings.select(*dict.fromkeys([*RECORD_ORDER, *keep, "location", "temperature"]))
    out = running_aggregates(
        t,
        group=["location"],
        order=RECORD_ORDER,
        chunk=time_chunk("ts", chunk_seconds),
        aggs={
            "running_count": Running("count"),
            "_lo": Running("min", "temperature"),
            "_hi": Running("max", "temperature"),
        },
    )
    return out.select(
        "log_partition",
        "log_offset",
        *keep,
        "location",
        "running_count",
        to_fahrenheit(F.least(F.col("_lo"), F.lit(MIN_SEED))).alias("running_min_temp_f"),
        to_fahrenheit(F.greatest(F.col("_hi"), F.lit(MAX_SEED))).alias("running_max_temp_f"),
    )


def alert_running_counts_of(
    alerts: DataFrame, key: str, chunk_seconds: int = CHUNK_SECONDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """After each alert: the running alert count of its station name or type.
    ``keep`` names further columns of the alerts to return."""
    t = alerts.select(*dict.fromkeys([*RECORD_ORDER, *keep, key]))
    out = running_aggregates(
        t,
        group=[key],
        order=RECORD_ORDER,
        chunk=time_chunk("ts", chunk_seconds),
        aggs={"running_count": Running("count")},
    )
    return out.select("log_partition", "log_offset", *keep, key, "running_count")


def station_running_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changelog of reports 1, 3 and 10 on the readings table."""
    return station_running_stats_of(decode_readings(read_topic(spark, source_dir, READINGS_TOPIC)))


def location_running_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changelog of reports 2 and 4 on the readings table."""
    return location_running_stats_of(decode_readings(read_topic(spark, source_dir, READINGS_TOPIC)))


def station_alert_running_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changelog of report 5 on the alerts table."""
    return alert_running_counts_of(decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC)), "station")


def alert_type_running_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changelog of report 6 on the alerts table."""
    return alert_running_counts_of(decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC)), "type")


def late_records_by_partition(
    spark: SparkSession, source_dir: str, delay_seconds: float = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Per log partition of readings and alerts, the records that arrive later
    than the band join's lateness allowance, valid or not."""
    parts = [
        lateness_by_partition(
            read_records(spark, table_path(source_dir, topic)), topic, delay_seconds
        )
        for topic in (READINGS_TOPIC, ALERTS_TOPIC)
    ]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL

_ORDER = "ORDER BY ts, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

STATION_RUNNING_STATS_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query=f"""
    SELECT log_partition, log_offset, station,
           count(*) OVER w AS running_count,
           least(min(temperature) OVER w, 1000.0) AS running_min_temp,
           greatest(max(temperature) OVER w, -1000.0) AS running_max_temp,
           CAST(sum(CAST(temperature AS DECIMAL(18,4))) OVER w AS DOUBLE) / count(*) OVER w AS running_avg_temp
    FROM valid_readings
    WINDOW w AS (PARTITION BY station {_ORDER})""",
)

LOCATION_RUNNING_STATS_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query=f"""
    SELECT log_partition, log_offset, location,
           count(*) OVER w AS running_count,
           least(min(temperature) OVER w, 1000.0) * 9.0 / 5.0 + 32.0 AS running_min_temp_f,
           greatest(max(temperature) OVER w, -1000.0) * 9.0 / 5.0 + 32.0 AS running_max_temp_f
    FROM valid_readings
    WINDOW w AS (PARTITION BY location {_ORDER})""",
)

STATION_ALERT_RUNNING_COUNTS_SQL = with_ctes(
    CLASSIFIED_ALERTS,
    query=f"""
    SELECT log_partition, log_offset, station, count(*) OVER (PARTITION BY station {_ORDER}) AS running_count
    FROM valid_alerts""",
)

ALERT_TYPE_RUNNING_COUNTS_SQL = with_ctes(
    CLASSIFIED_ALERTS,
    query=f"""
    SELECT log_partition, log_offset, type, count(*) OVER (PARTITION BY type {_ORDER}) AS running_count
    FROM valid_alerts""",
)

LATE_RECORDS_BY_PARTITION_SQL = """
WITH logged AS (
    SELECT 'standard_weather' AS source, log_partition, log_offset, epoch_us(ts) AS us FROM standard_weather
    UNION ALL
    SELECT 'weather_alerts', log_partition, log_offset, epoch_us(ts) FROM weather_alerts
),
scanned AS (
    SELECT *, max(us) OVER (PARTITION BY source, log_partition ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
    FROM logged
)
SELECT source, log_partition, count(*) AS records,
       count(*) FILTER (WHERE us < earlier_max - 21000000) AS late_records,
       coalesce(max(greatest(earlier_max - us, 0)) / 1e6, 0.0) AS max_lag_seconds
FROM scanned GROUP BY source, log_partition
"""
