"""Readers and writers for raw keyed records and the station table.

A topic is held either in Kafka or as a folder of Parquet (or JSON lines)
files with the columns of :data:`weathervane.schemas.RAW_RECORD`. Batch jobs and
streams read both the same way, so every operator downstream sees one shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.operators.changelog import Running, running_aggregates
from weathervane.schemas import RAW_COLUMNS, RAW_RECORD, STATIONS
from weathervane.sources.workspace import make_folder

# Topic names of the log and the files that archive them.
STATION_FEED = "station_feed"
READINGS_TOPIC = "standard_weather"
ALERTS_TOPIC = "weather_alerts"
STATION_TABLE = "weather_stations"

LOG_PARTITIONS = 8
APPEND_SHARES = 32


def table_path(source_dir: str, name: str) -> str:
    """Path of an archived topic or table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in RAW_RECORD.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in RAW_COLUMNS])


def read_records(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Raw records of one archived topic, as a table or as a stream.

    The explicit schema avoids inference. A stream reads a folder: each new
    file in it is a new slice of the log, picked up in name order, at most
    ``max_files_per_trigger`` per micro-batch; ``file_glob`` restricts the
    folder to matching file names.
    """
    if streaming:
        reader = spark.readStream.schema(RAW_RECORD).format(fmt)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if file_glob is not None:
            reader = reader.option("pathGlobFilter", file_glob)
        return _typed(reader.load(path))
    return _typed(spark.read.schema(RAW_RECORD).format(fmt).load(path))


def read_topic(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    """Batch read of an archived topic stored as ``<source_dir>/<topic>.parquet``."""
    return read_records(spark, table_path(source_dir, topic))


def stream_topic(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    """Stream of an archived topic stored as ``<source_dir>/<topic>.parquet``, a
    folder of part files or a single file."""
    path = table_path(source_dir, topic)
    if _is_folder(spark, path):
        return read_records(spark, path, streaming=True)
    return read_records(spark, source_dir, streaming=True, file_glob=f"{topic}.parquet")


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Raw records straight from a Kafka topic (needs the Kafka connector).

    Offsets are tracked by the stream's checkpoint, so a restart resumes where
    it stopped; ``starting_offsets`` only applies to a fresh checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.load()
    return df.select(
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str):
    """Append keyed records (``key``, ``value`` text) to a Kafka topic."""
    return (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append raw records to an archived topic folder."""
    records.select(*RAW_COLUMNS).write.mode(mode).parquet(path)


def append_records(records: DataFrame, path: str, partitions: int = LOG_PARTITIONS) -> None:
    """Appends new records (key, value, ts) to an archived topic at the next free log positions.

    The key decides the log partition, as in a message log. Offsets go on from the
    topic's last ones without gaps or repeats, in order of record time to the second.
    They are counted in parallel: by second and by a share of the keys, with only the
    totals of these parts added up. One job at a time may append to a topic.
    """
    spark = records.sparkSession
    share = F.pmod(F.xxhash64("key", "value"), F.lit(APPEND_SHARES))
    dealt = records.select(
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.col("ts"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("log_partition"),
    ).withColumn("_part", F.struct(F.unix_seconds("ts").alias("second"), share.alias("share")))
    before = {"_before": Running("count")}
    counted = running_aggregates(dealt, ["log_partition"], ["_part", "ts", "key", "value"], F.col("_part"), before, inclusive=False)
    make_folder(spark, path)
    ends = spark.read.schema(RAW_RECORD).parquet(path).groupBy("log_partition").agg(F.max("log_offset").alias("last"))
    last = dict(ends.collect())  # a row for each log partition
    starts = spark.createDataFrame([(p, last.get(p, -1) + 1) for p in range(partitions)], "log_partition int, _start long")
    offset = (F.col("_before") + F.col("_start")).cast("long").alias("log_offset")
    write_records(counted.join(starts, "log_partition").select("key", "value", "ts", "log_partition", offset), path)


def read_stations(
    spark: SparkSession,
    source: str,
    *,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    num_partitions: int = 8,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The station table, from Parquet or from the operational database.

    With ``jdbc_url`` the table ``source`` is read in ``num_partitions``
    parallel id ranges; ``id_bounds`` gives the range stride (rows outside it
    still land in the first or last range). Without it ``source`` is a Parquet
    path.
    """
    if jdbc_url is None:
        df = spark.read.parquet(source)
    else:
        if id_bounds is None:
            bounds = (
                spark.read.jdbc(
                    jdbc_url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {source}) b", properties=properties or {}
                )
                .first()
            )
            id_bounds = (int(bounds["lo"] or 0), int(bounds["hi"] or 0))
        df = spark.read.jdbc(
            jdbc_url,
            source,
            column="id",
            lowerBound=id_bounds[0],
            upperBound=max(id_bounds[1], id_bounds[0] + 1),
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATIONS.fields])
