"""Continuous decoding of a topic into its typed table and quarantine.

One stream per topic classifies every record once and appends it to a Parquet
table partitioned by ``status`` (``valid`` or ``bad``): the typed table is the
``valid`` partition, the quarantine the ``bad`` one. The file sink commits each
micro-batch through its own log, so after any stop and restart from the
checkpoint every record is in the table exactly once, and downstream streams
that read the table see only committed batches. No watermark is involved, so
late records are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weathervane.operators.decode import classify_alerts, classify_readings, classify_station_feed
from weathervane.schemas import (
    RAW_RECORD,
    ALERT_COLUMNS,
    ALERTS,
    QUARANTINE_COLUMNS,
    READING_COLUMNS,
    READINGS,
    STATION_EVENT_COLUMNS,
    STATION_EVENTS,
)

CLASSIFIERS = {
    "readings": (classify_readings, READING_COLUMNS, READINGS),
    "alerts": (classify_alerts, ALERT_COLUMNS, ALERTS),
    "station_feed": (classify_station_feed, STATION_EVENT_COLUMNS, STATION_EVENTS),
}


def classified_with_status(raw: DataFrame, kind: str) -> DataFrame:
    """Every record with its decoded fields, its reason and a status partition.

    Only bad records keep their raw key and value, which the quarantine shows; for the
    others they would take more room than all typed fields.
    """
    classify, columns, _ = CLASSIFIERS[kind]
    c = classify(raw)
    bad = F.col("reason").isNotNull()
    extra = [x for x in columns if x not in ("log_partition", "log_offset", "ts")]
    return c.select(
        "log_partition",
        "log_offset",
        F.when(bad, F.col("key")).alias("key"),
        F.when(bad, F.col("value")).alias("value"),
        "ts",
        *[x for x in extra if x != "station_id"],
        "station_id",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("bad")).alias("status"),
    )


def start_ingest(
    raw_stream: DataFrame,
    kind: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start decoding a raw record stream into ``table_dir``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop). ``partitions`` spreads each micro-batch
    over that many tasks (hashing the log position) before decoding, for
    sources that deliver a batch in fewer splits than there are cores - a
    topic archived as one file, say. A Kafka source with enough topic
    partitions (or ``minPartitions``) needs none.
    """
    if partitions is not None:
        raw_stream = raw_stream.repartition(partitions, "log_partition", "log_offset")
    writer = (
        classified_with_status(raw_stream, kind)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


_SCHEMAS: dict = {}


def ingested_schema(spark: SparkSession, kind: str):
    """Schema of an ingest table, derived once from the classifier's plan."""
    if kind not in _SCHEMAS:
        empty = spark.createDataFrame([], RAW_RECORD)
        _SCHEMAS[kind] = classified_with_status(empty, kind).schema
    return _SCHEMAS[kind]


def _read(spark: SparkSession, table_dir: str, kind: str, streaming: bool) -> DataFrame:
    schema = ingested_schema(spark, kind)
    if streaming:
        # The stream reads the table through the sink's commit log, so it only
        # ever sees whole committed batches.
        return spark.readStream.schema(schema).parquet(table_dir)
    return spark.read.schema(schema).parquet(table_dir)


def typed_table(spark: SparkSession, table_dir: str, kind: str, streaming: bool = False) -> DataFrame:
    """Valid rows of an ingested topic, in the typed table's columns."""
    _, columns, schema = CLASSIFIERS[kind]
    df = _read(spark, table_dir, kind, streaming).where(F.col("status") == F.lit("valid"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def quarantine_table(spark: SparkSession, table_dir: str, kind: str, streaming: bool = False) -> DataFrame:
    """Bad records of an ingested topic with the reason they were rejected."""
    df = _read(spark, table_dir, kind, streaming).where(F.col("status") == F.lit("bad"))
    return df.select(*QUARANTINE_COLUMNS)
