"""Jobs that look after the station network and its archived topics.

Silent stations, sensor glitches, readings with outdated station details, and
copies of the topics without redelivered records. Each job follows one station
through time. The busiest station may hold a large part of all records, so its
history is cut into blocks of time: windows run inside a block, and only one
summary row per block is ordered over the station's whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.operators.decode import decode_readings, decode_station_feed
from weathervane.plans.reports import DEFAULT_AS_OF
from weathervane.plans.sql import CLASSIFIED_READINGS, CLASSIFIED_STATION_FEED, with_ctes
from weathervane.sources.records import (
    ALERTS_TOPIC,
    READINGS_TOPIC,
    STATION_FEED,
    STATION_TABLE,
    read_stations,
    read_topic,
    table_path,
)
from weathervane.sources.workspace import new_run_dir, unsorted_writes, written

READING_COLUMNS = ["log_partition", "log_offset", "ts", "station_id", "station", "location", "temperature"]
BLOCK_SECONDS = 3600


def time_block(seconds: int = BLOCK_SECONDS) -> Column:
    """The number of the stretch of time that a record's ``ts`` lies in."""
    return F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once, at its first log position, with its number of deliveries.

    Deliveries of one record agree in key, value and time, nulls included. Few records
    come twice, so they are dealt out as they are. To count them where they are read
    would sort a whole input split in each task and hardly leave fewer.
    """
    first = F.min(F.struct("log_partition", "log_offset")).alias("first")
    record = ["key", "value", "ts"]
    once = records.repartition(*record).groupBy(*record).agg(first, F.count("*").alias("deliveries"))
    return once.select("first.*", "key", "value", "ts", "deliveries")


def topics_without_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes clean copies of the three topics to a new folder, which other jobs
    can take as their source folder, and returns their records."""
    out, copies = new_run_dir(spark, "clean-topics"), []
    for topic in (STATION_FEED, READINGS_TOPIC, ALERTS_TOPIC):
        clean = distinct_records(read_topic(spark, source_dir, topic))
        clean.write.parquet(table_path(out, topic))
        stored = spark.read.schema(clean.schema).parquet(table_path(out, topic))
        copies.append(stored.select(F.lit(topic).alias("source"), "*"))
    return reduce(DataFrame.unionByName, copies)


def silences(stations: DataFrame, records: DataFrame, gap_hours: int, as_of: str) -> DataFrame:
    """Every stretch longer than the gap in which a station sent no record.

    A block of time as long as the gap holds no such silence, so the first and
    last record of each block are all that has to be compared.
    """
    end, gap = F.lit(f"{as_of}Z").cast("timestamp"), gap_hours * 3_600_000_000
    blocks = records.where(F.col("key").isNotNull() & (F.col("ts") <= end)).groupBy(
        "key", time_block(gap_hours * 3600).alias("block")
    ).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    following = F.lead("first").over(Window.partitionBy("key").orderBy("block"))
    alive = blocks.select("key", F.col("last").alias("silent_from"), following.alias("silent_to"))
    found = stations.join(alive, stations["id"].cast("string") == alive["key"], "left")
    length = F.unix_micros(F.coalesce("silent_to", end)) - F.unix_micros("silent_from")
    return found.where(F.col("silent_from").isNull() | (length > gap)).select(
        F.col("id").cast("long").alias("station_id"), "name", "location", "silent_from", "silent_to"
    )


def station_outages(
    spark: SparkSession, source_dir: str, gap_hours: int = 24, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Silences of more than a day per station; one row without times for a
    station that never reported. A silence that lasts has no end."""
    stations = read_stations(spark, table_path(source_dir, STATION_TABLE))
    return silences(stations, read_topic(spark, source_dir, READINGS_TOPIC), gap_hours, as_of)


def with_spikes(readings: DataFrame, jump: float) -> DataFrame:
    """Readings with ``spike``: whether one lies more than ``jump`` above, or below,
    all readings of its station at the nearest times before and after."""
    keyed = readings.where("station_id is not null")
    moments = keyed.groupBy("station_id", "ts").agg(
        F.struct(F.min("temperature").alias("lo"), F.max("temperature").alias("hi")).alias("range")
    ).withColumn("block", time_block())
    in_order = Window.partitionBy("station_id").orderBy("block")
    edges = moments.groupBy("station_id", "block").agg(
        F.min_by("range", "ts").alias("first"), F.max_by("range", "ts").alias("last")
    ).select(
        "station_id", "block", F.lag("last").over(in_order).alias("earlier"), F.lead("first").over(in_order).alias("later")
    )
    in_block = Window.partitionBy("station_id", "block").orderBy("ts")
    near = moments.select(
        "station_id", "block", "ts", F.lag("range").over(in_block).alias("prev"), F.lead("range").over(in_block).alias("next")
    ).join(edges, ["station_id", "block"]).select(
        "station_id", "ts", F.coalesce("prev", "earlier").alias("before"), F.coalesce("next", "later").alias("after")
    ).where("before is not null and after is not null")
    above = F.col("temperature") - F.greatest("before.hi", "after.hi") > jump
    below = F.least("before.lo", "after.lo") - F.col("temperature") > jump
    judged = keyed.join(near, ["station_id", "ts"], "left").withColumn("spike", F.coalesce(above | below, F.lit(False)))
    unkeyed = readings.where("station_id is null").withColumn("spike", F.lit(False))
    return judged.select(*READING_COLUMNS, "spike").unionByName(unkeyed.select(*READING_COLUMNS, "spike"))


def reading_spikes(spark: SparkSession, source_dir: str, jump: float = 20.0) -> DataFrame:
    """Writes the valid readings to a new folder, sensor glitches under
    ``spike=true`` and the others under ``spike=false``, and returns the glitches."""
    out = new_run_dir(spark, "reading-spikes")
    # Readings are compared with their neighbours in several passes, but decoded once.
    readings = written(decode_readings(read_topic(spark, source_dir, READINGS_TOPIC)), "reading-spikes-typed")
    marked = with_spikes(readings, jump)
    with unsorted_writes(spark):
        marked.write.partitionBy("spike").parquet(out)
    return spark.read.schema(marked.schema).parquet(out).where("spike").select(*READING_COLUMNS)


def with_station_in_force(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Readings with the name and location that the station feed had in force at
    their time, and whether their own differ from these."""
    latest = F.max_by(F.struct("station", "location"), F.struct("log_partition", "log_offset"))
    changes = events.groupBy("station_id", "ts").agg(latest.alias("feed"))
    keyed = readings.where("station_id is not null").select(F.struct(*READING_COLUMNS).alias("reading"), "station_id", "ts")
    line = keyed.unionByName(changes, allowMissingColumns=True).withColumn("block", time_block())
    so_far = Window.partitionBy("station_id", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("station_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy("station_id", "block").agg(
        F.max_by("feed", F.when(F.col("feed").isNotNull(), F.col("ts"))).alias("newest")
    ).select("station_id", "block", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    placed = line.withColumn("own", F.last("feed", ignorenulls=True).over(so_far)).where("reading is not null")
    found = placed.join(carried, ["station_id", "block"]).select("reading.*", F.coalesce("own", "carried").alias("feed"))
    unkeyed = readings.where("station_id is null").select(*READING_COLUMNS)
    same = F.col("station").eqNullSafe(F.col("feed.station")) & F.col("location").eqNullSafe(F.col("feed.location"))
    return found.unionByName(unkeyed, allowMissingColumns=True).select(
        *READING_COLUMNS,
        F.col("feed").isNotNull().alias("known"),
        F.col("feed.station").alias("feed_station"),
        F.col("feed.location").alias("feed_location"),
        (F.col("feed").isNotNull() & ~same).alias("outdated"),
    )


def readings_with_station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid reading beside its station's details at that time."""
    readings = decode_readings(read_topic(spark, source_dir, READINGS_TOPIC))
    return with_station_in_force(readings, decode_station_feed(read_topic(spark, source_dir, STATION_FEED)))


# ---------------------------------------------------------------------------
# Reference SQL

TOPICS_WITHOUT_REDELIVERIES_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS source, min((log_partition, log_offset))[1] AS log_partition,
               min((log_partition, log_offset))[2] AS log_offset, key, value, ts, count(*) AS deliveries
        FROM {topic} GROUP BY key, value, ts"""
    for topic in (STATION_FEED, READINGS_TOPIC, ALERTS_TOPIC)
)

STATION_OUTAGES_SQL = """
WITH seen AS (
    SELECT s.id, s.name, s.location, r.ts AS silent_from,
           lead(r.ts) OVER (PARTITION BY s.id ORDER BY r.ts) AS silent_to
    FROM weather_stations s LEFT JOIN standard_weather r
      ON r.key = CAST(s.id AS VARCHAR) AND r.ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT id AS station_id, name, location, silent_from, silent_to FROM seen
WHERE silent_from IS NULL
   OR coalesce(silent_to, TIMESTAMPTZ '2026-03-15 00:00:00+00') - silent_from > INTERVAL 24 HOUR"""

READING_SPIKES_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""
    SELECT log_partition, log_offset, ts, station_id, station, location, temperature
    FROM valid_readings JOIN (
        SELECT station_id, ts, lag(lo) OVER w AS lo_a, lag(hi) OVER w AS hi_a, lead(lo) OVER w AS lo_b, lead(hi) OVER w AS hi_b
        FROM (SELECT station_id, ts, min(temperature) AS lo, max(temperature) AS hi FROM valid_readings GROUP BY ALL)
        WINDOW w AS (PARTITION BY station_id ORDER BY ts)
    ) USING (station_id, ts)
    WHERE lo_a IS NOT NULL AND lo_b IS NOT NULL
      AND (temperature - greatest(hi_a, hi_b) > 20 OR least(lo_a, lo_b) - temperature > 20)""",
)

READINGS_WITH_STATION_HISTORY_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_STATION_FEED,
    query="""
    SELECT r.log_partition, r.log_offset, r.ts, r.station_id, r.station, r.location, r.temperature,
           f.ts IS NOT NULL AS known, f.station AS feed_station, f.location AS feed_location,
           f.ts IS NOT NULL AND (r.station IS DISTINCT FROM f.station OR r.location IS DISTINCT FROM f.location) AS outdated
    FROM valid_readings r ASOF LEFT JOIN (
        SELECT * FROM feed_classified WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY log_partition DESC, log_offset DESC) = 1
    ) f ON r.station_id = f.station_id AND r.ts >= f.ts""",
)
