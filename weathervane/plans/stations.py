"""Station table jobs: load and check it, publish it as change records, and
fan each station change record out into one reading and one alert record.

The fan-out stands in for the station simulator that feeds the readings and
alerts topics. Its temperature, type and date are derived from the record's
own log position and time instead of a random draw, so a re-run or a restarted
stream produces the same records again rather than new ones.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.functions.formatting import format_alert_date, format_temperature
from weathervane.functions.json import is_json_number, is_json_object_text, is_json_string, json_text, parse_json_value
from weathervane.operators.aggregates import count_by
from weathervane.operators.decode import decode_station_feed
from weathervane.operators.filters import alerts_of_type
from weathervane.plans.reports import run_all_reports
from weathervane.plans.sql import CLASSIFIED_STATION_FEED, with_ctes
from weathervane.sources.records import (
    ALERTS_TOPIC,
    READINGS_TOPIC,
    STATION_FEED,
    STATION_TABLE,
    append_records,
    read_stations,
    read_topic,
    table_path,
    write_records,
)
from weathervane.sources.workspace import new_run_dir, written

# The schema object a database change connector puts beside each row's payload.
CONNECT_SCHEMA_JSON = (
    '{"type":"struct","fields":['
    '{"type":"int64","optional":false,"field":"id"},'
    '{"type":"string","optional":true,"field":"name"},'
    '{"type":"string","optional":true,"field":"location"}],'
    '"optional":false,"name":"weather_stations"}'
)

# Simulated readings lie in [-10.0, 51.0] with one decimal; alerts are green or red.
TEMPERATURE_LOW_TENTHS = -100
TEMPERATURE_STEPS = 611
ALERT_TYPES = ("green", "red")
FANOUT_TOPICS = {"reading": READINGS_TOPIC, "alert": ALERTS_TOPIC}


def checked_stations(stations: DataFrame) -> DataFrame:
    """The station table with its key checked: the job fails, writing nothing,
    when an id is null or appears twice. Rows pass through byte for byte."""
    per_id = Window.partitionBy("id")
    counted = stations.select("id", "name", "location", F.count(F.lit(1)).over(per_id).alias("_n"))
    guard = (
        F.when(F.col("id").isNull(), F.raise_error(F.lit("station table has a null id")))
        .when(
            F.col("_n") > 1,
            F.raise_error(F.concat(F.lit("station id appears twice: "), F.col("id").cast("string"))),
        )
        .otherwise(F.lit(True))
    )
    return counted.where(guard).select("id", "name", "location")


def station_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed station table read from the operational database's export, with
    its key checked. For a live database use :func:`read_stations` with a
    JDBC URL, which reads in parallel id ranges. The table is written to a new
    run folder."""
    return written(checked_stations(read_stations(spark, table_path(source_dir, STATION_TABLE))), "station-table")


def write_station_table(stations: DataFrame, path: str) -> None:
    checked_stations(stations).write.parquet(path)


def publish_stations(stations: DataFrame, with_schema: bool = True) -> DataFrame:
    """Each station row as a change record: key is the id, value a JSON envelope
    whose payload holds id, name and location (JSON null when null)."""
    payload = F.to_json(
        F.struct(F.col("id"), F.col("name"), F.col("location")), {"ignoreNullFields": "false"}
    )
    if with_schema:
        value = F.concat(F.lit('{"schema":' + CONNECT_SCHEMA_JSON + ',"payload":'), payload, F.lit("}"))
    else:
        value = F.concat(F.lit('{"payload":'), payload, F.lit("}"))
    return stations.select(F.col("id").alias("station_id"), value.alias("value"))


def _key(station_id: Column) -> Column:
    return F.to_json(F.struct(station_id.alias("id")))


def append_stations(stations: DataFrame, topics_dir: str, at: datetime | None = None) -> None:
    """Appends each station row to the station feed as a change record of the moment ``at`` (now)."""
    records = publish_stations(stations).select(_key(F.col("station_id")).alias("key"), "value", _moment(at).alias("ts"))
    append_records(records, table_path(topics_dir, STATION_FEED))


def _moment(at: datetime | None) -> Column:
    return F.lit(at or datetime.now(timezone.utc)).cast("timestamp")


def station_table_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station table as change records, appended to a station feed in a new run
    folder and returned from there."""
    topics = new_run_dir(spark, "station-publish")
    append_stations(read_stations(spark, table_path(source_dir, STATION_TABLE)), topics)
    station_id = F.get_json_object("key", "$.id").cast("long")
    return read_topic(spark, topics, STATION_FEED).select(station_id.alias("station_id"), "value")


def station_changes(stations: DataFrame, feed_raw: DataFrame) -> DataFrame:
    """What the station feed has to be told: station_id (text), change (``new``,
    ``changed`` or ``removed``), name and location.

    The feed's last word on a station is its last valid change record or deletion (a
    record without a value whose key names the station), by record time and then log
    position. Ids compare as text, names and locations exactly, and null equals null.
    """
    position = F.struct("ts", "log_partition", "log_offset")
    events = decode_station_feed(feed_raw).select(
        "station_id", position.alias("position"), F.struct(F.lit(False).alias("deleted"), "station", "location").alias("said")
    )
    key = parse_json_value(F.col("key"))
    is_id = is_json_string(key, "$.id") | is_json_number(key, "$.id")
    nothing = F.lit(None).cast("string")
    deletions = feed_raw.where(F.col("value").isNull() & is_json_object_text(F.col("key")) & is_id).select(
        json_text(key, "$.id").alias("station_id"),
        position.alias("position"),
        F.struct(F.lit(True).alias("deleted"), nothing.alias("station"), nothing.alias("location")).alias("said"),
    )
    last = events.unionByName(deletions).groupBy("station_id").agg(F.max_by("said", "position").alias("said"))
    now = stations.select(F.col("id").cast("string").alias("station_id"), "name", "location", F.lit(True).alias("exists"))
    both = now.join(last, "station_id", "full_outer")
    known = ~F.coalesce(F.col("said.deleted"), F.lit(True))
    same = F.col("name").eqNullSafe(F.col("said.station")) & F.col("location").eqNullSafe(F.col("said.location"))
    change = (
        F.when(F.col("exists") & ~known, "new")
        .when(F.col("exists") & ~same, "changed")
        .when(F.col("exists").isNull() & known, "removed")
    )
    return both.select("station_id", change.alias("change"), "name", "location").where(F.col("change").isNotNull())


def append_changes(changes: DataFrame, topics_dir: str, at: datetime | None = None) -> None:
    """Appends a change record for each new or changed station and a deletion for each removed one."""
    kept = changes.where("change != 'removed'").select(F.col("station_id").cast("long").alias("id"), "name", "location")
    gone = changes.where("change = 'removed'").select(_key(F.col("station_id")).alias("key"), F.lit(None).cast("string").alias("value"))
    records = publish_stations(kept).select(_key(F.col("station_id")).alias("key"), "value").unionByName(gone)
    append_records(records.withColumn("ts", _moment(at)), table_path(topics_dir, STATION_FEED))


def station_changes_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stations whose rows differ from what the station feed last said, with the
    records that tell it so appended to a feed topic in a new run folder."""
    stations = read_stations(spark, table_path(source_dir, STATION_TABLE))
    changes = written(station_changes(stations, read_topic(spark, source_dir, STATION_FEED)), "station-changes")
    append_changes(changes, new_run_dir(spark, "station-changes-feed"))
    return changes


def _draw(salt: str) -> Column:
    """A stable pseudo-random non-negative number per feed record."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col("log_partition"), F.col("log_offset")), F.lit(1 << 30))


def fanout_rows(events: DataFrame) -> DataFrame:
    """Two rows per station event: a simulated reading and a simulated alert,
    both keyed by station id and carrying the record's position and time."""
    tenths = F.pmod(_draw("temperature"), F.lit(TEMPERATURE_STEPS)) + F.lit(TEMPERATURE_LOW_TENTHS)
    temperature = format_temperature(tenths.cast("double") / F.lit(10.0))
    alert_type = F.element_at(F.array(*[F.lit(t) for t in ALERT_TYPES]), (F.pmod(_draw("type"), F.lit(2)) + 1).cast("int"))
    base = ["log_partition", "log_offset", "ts", "station_id", "station", "location"]
    return events.select(
        *base,
        F.inline(
            F.array(
                F.struct(
                    F.lit("reading").alias("kind"),
                    temperature.alias("temperature"),
                    F.lit(None).cast("string").alias("type"),
                    F.lit(None).cast("string").alias("date"),
                ),
                F.struct(
                    F.lit("alert").alias("kind"),
                    F.lit(None).cast("string").alias("temperature"),
                    alert_type.alias("type"),
                    format_alert_date(F.col("ts")).alias("date"),
                ),
            )
        ),
    ).select("kind", *base, "temperature", "type", "date")


def fanout_records(rows: DataFrame, kind: str) -> DataFrame:
    """Raw keyed JSON records of one kind (``reading`` or ``alert``), ready to
    append to the readings or alerts topic."""
    fields = ["station", "location", "temperature"] if kind == "reading" else ["station", "location", "type", "date"]
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return rows.where(F.col("kind") == F.lit(kind)).select(
        F.col("station_id").alias("key"), value.alias("value"), "ts", "log_partition", "log_offset"
    )


def station_feed_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """One simulated reading and one simulated alert per valid station feed record,
    written as keyed records to a readings and an alerts topic in a new run folder."""
    out = new_run_dir(spark, "station-fanout")
    rows = written(fanout_rows(decode_station_feed(read_topic(spark, source_dir, STATION_FEED))), "station-fanout-rows")
    write_records(fanout_records(rows, "reading"), table_path(out, READINGS_TOPIC))
    write_records(fanout_records(rows, "alert"), table_path(out, ALERTS_TOPIC))
    return rows


def append_fanout(spark: SparkSession, topics_dir: str) -> None:
    """Appends the simulated reading and alert of each record of a folder's station feed to its topics."""
    rows = fanout_rows(decode_station_feed(read_topic(spark, topics_dir, STATION_FEED)))
    for kind, topic in FANOUT_TOPICS.items():
        append_records(fanout_records(rows, kind), table_path(topics_dir, topic))


def station_table_to_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the station table to the reports: each station is published to a new feed,
    the feed fans out into new readings and alerts topics, and the reports read those.

    One row per station name with its reading and alert counts, temperature range and
    mean, red alerts and the lowest reading near one.
    """
    topics = new_run_dir(spark, "station-reports")
    append_stations(read_stations(spark, table_path(source_dir, STATION_TABLE)), topics)
    append_fanout(spark, topics)
    out = f"{topics}/results"
    rows = run_all_reports(spark, read_topic(spark, topics, READINGS_TOPIC), read_topic(spark, topics, ALERTS_TOPIC), out)
    value = lambda report, metric: F.max(F.when((F.col("report") == report) & (F.col("metric") == metric), F.col("value")))
    by_station = rows.where(F.col("report").isin(1, 3, 5, 7, 10)).groupBy(F.col("group_value").alias("station")).agg(
        value(1, "count").cast("long").alias("reading_count"),
        value(5, "count").cast("long").alias("alert_count"),
        value(3, "minTemp").alias("min_temp"),
        value(3, "maxTemp").alias("max_temp"),
        value(10, "averageTemp").alias("avg_temp"),
        value(7, "minTemperature").alias("red_min_temp"),
    )
    red = count_by(alerts_of_type(spark.read.parquet(f"{out}/alerts")), "station", "red_alert_count")
    columns = ["station", "reading_count", "alert_count", "min_temp", "max_temp", "avg_temp"]
    red_count = F.coalesce("red_alert_count", F.lit(0).cast("long")).alias("red_alert_count")
    return by_station.join(red, "station", "left").select(*columns, red_count, "red_min_temp")


def latest_station_events(events: DataFrame) -> DataFrame:
    """The compacted station feed: per station id, the name and location of its
    last change record in (record time, log partition, offset) order, with
    that record's position and the number of change records seen.

    One aggregate with partial ``max_by`` per task, so even a station with a
    very long change history costs one small row per task before the shuffle.
    """
    order = F.struct("ts", "log_partition", "log_offset")
    last = F.struct("station", "location", "ts", "log_partition", "log_offset")
    return events.groupBy("station_id").agg(
        F.max_by(last, order).alias("_last"), F.count(F.lit(1)).alias("records")
    ).select("station_id", "_last.*", "records")


def station_feed_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest name and location per station id from the station change feed."""
    return latest_station_events(decode_station_feed(read_topic(spark, source_dir, STATION_FEED)))


# ---------------------------------------------------------------------------
# Reference SQL

STATION_TABLE_LOAD_SQL = "SELECT id, name, location FROM weather_stations"

STATION_FEED_LATEST_SQL = with_ctes(
    CLASSIFIED_STATION_FEED,
    query="""
    SELECT station_id, station, location, ts, log_partition, log_offset, records FROM (
        SELECT station_id, station, location, ts, log_partition, log_offset,
               count(*) OVER (PARTITION BY station_id) AS records,
               row_number() OVER (PARTITION BY station_id
                                  ORDER BY ts DESC, log_partition DESC, log_offset DESC) AS rn
        FROM feed_classified WHERE reason IS NULL
    ) t WHERE rn = 1""",
)
