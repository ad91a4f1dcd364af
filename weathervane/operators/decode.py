"""Decode raw topic records into typed tables, setting bad records aside.

Each decoder first *classifies* every record: it parses the value once into a
variant, reads the typed fields, and computes ``reason``, the first rule the
record breaks (null when it is valid). The typed table and the quarantine are
two filters over that one classification, so together they cover the input
exactly once, and a job that needs both decodes the input a single time.

``on_error`` chooses what happens to bad records in the typed output:
``"drop"`` leaves them to the quarantine, ``"fail"`` stops the job at the first
one it meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane.functions.json import (
    is_json_object,
    is_json_object_text,
    is_json_string,
    is_number_type,
    is_string_type,
    json_double,
    json_text,
    json_type,
    parse_json_value,
)
from weathervane.functions.parsing import decimal_number, is_finite, parse_alert_date
from weathervane.schemas import (
    ALERT_COLUMNS,
    QUARANTINE_COLUMNS,
    READING_COLUMNS,
    STATION_EVENT_COLUMNS,
)

# Reasons, in the order they are tested.
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
MISSING_ID = "missing_id"
BAD_TEMPERATURE = "bad_temperature"
BAD_DATE = "bad_date"

ON_ERROR_MODES = ("drop", "fail")


def _first_reason(reason: Column) -> Column:
    """The classification's reason column, kept opaque to filter pushdown.

    Pushing a filter on ``reason`` below the classification would copy the
    JSON parse into the filter once for every field it checks, and below a
    repartition it would run before the input is spread. The leading branch
    never fires (partition ids are never negative), but marks the column as
    non-deterministic, so Catalyst evaluates the filter on the computed column
    and each record is parsed exactly once.
    """
    return F.when(F.spark_partition_id() < F.lit(0), F.lit(None).cast("string")).otherwise(reason)


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw columns plus the parsed variant ``_v`` and the malformed flag."""
    v = parse_json_value(F.col("value"))
    return raw.select(
        "*",
        v.alias("_v"),
    ).withColumn(
        "_not_object",
        F.col("_v").isNull() | ~is_json_object_text(F.col("value")),
    )


def classify_readings(raw: DataFrame) -> DataFrame:
    """Raw reading records with typed ``station``, ``location``, ``temperature``
    and the ``reason`` a bad record is rejected."""
    p = _parsed(raw)
    v = F.col("_v")
    typed = p.select(
        "*",
        is_json_string(v, "$.station").alias("_station_ok"),
        is_json_string(v, "$.location").alias("_location_ok"),
        json_type(v, "$.temperature").alias("_temp_type"),
        json_text(v, "$.station").alias("station"),
        json_text(v, "$.location").alias("location"),
        json_text(v, "$.temperature").alias("_temp_text"),
    )
    # Each step is a column of its own: Spark evaluates an expression anew wherever a
    # branch repeats it.
    number = F.when(is_string_type(F.col("_temp_type")), decimal_number(F.col("_temp_text"))).when(
        is_number_type(F.col("_temp_type")), json_double(v, "$.temperature")
    )
    typed = typed.withColumn("_number", number)
    typed = typed.withColumn("temperature", F.when(is_finite(F.col("_number")), F.col("_number")))
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.col("_not_object"), F.lit(MALFORMED_JSON))
        .when(
            ~F.col("_station_ok")
            | ~F.col("_location_ok")
            | ~(is_string_type(F.col("_temp_type")) | is_number_type(F.col("_temp_type"))),
            F.lit(MISSING_FIELD),
        )
        .when(F.col("temperature").isNull(), F.lit(BAD_TEMPERATURE))
    )
    return typed.select(
        "log_partition",
        "log_offset",
        "key",
        "value",
        "ts",
        F.col("key").alias("station_id"),
        "station",
        "location",
        "temperature",
        _first_reason(reason).alias("reason"),
    )


def classify_alerts(raw: DataFrame) -> DataFrame:
    """Raw alert records with typed fields and the ``reason`` a bad record is
    rejected."""
    p = _parsed(raw)
    v = F.col("_v")
    typed = p.select(
        *[c for c in p.columns if c != "_v"],
        is_json_string(v, "$.station").alias("_station_ok"),
        is_json_string(v, "$.location").alias("_location_ok"),
        is_json_string(v, "$.type").alias("_type_ok"),
        is_json_string(v, "$.date").alias("_date_ok"),
        json_text(v, "$.station").alias("station"),
        json_text(v, "$.location").alias("location"),
        json_text(v, "$.type").alias("type"),
        json_text(v, "$.date").alias("_date_text"),
    ).withColumn("alert_date", parse_alert_date(F.col("_date_text")))
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.col("_not_object"), F.lit(MALFORMED_JSON))
        .when(
            ~(F.col("_station_ok") & F.col("_location_ok") & F.col("_type_ok") & F.col("_date_ok")),
            F.lit(MISSING_FIELD),
        )
        .when(F.col("alert_date").isNull(), F.lit(BAD_DATE))
    )
    return typed.select(
        "log_partition",
        "log_offset",
        "key",
        "value",
        "ts",
        F.col("key").alias("station_id"),
        "station",
        "location",
        "type",
        "alert_date",
        _first_reason(reason).alias("reason"),
    )


def classify_station_feed(raw: DataFrame) -> DataFrame:
    """Raw station feed records with the payload's id, name and location, and
    the ``reason`` a bad record is rejected. The record key is ignored."""
    p = _parsed(raw)
    v = F.col("_v")
    typed = p.select(
        *[c for c in p.columns if c != "_v"],
        is_json_object(v, "$.payload").alias("_payload_ok"),
        json_type(v, "$.payload.id").alias("_id_type"),
        json_text(v, "$.payload.id").alias("station_id"),
        json_text(v, "$.payload.name").alias("station"),
        json_text(v, "$.payload.location").alias("location"),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.col("_not_object"), F.lit(MALFORMED_JSON))
        .when(
            ~(F.col("_payload_ok") & (is_string_type(F.col("_id_type")) | is_number_type(F.col("_id_type")))),
            F.lit(MISSING_ID),
        )
    )
    return typed.select(
        "log_partition", "log_offset", "key", "value", "ts", "station_id", "station", "location",
        _first_reason(reason).alias("reason"),
    )


def _bad_record_guard(topic: str) -> Column:
    message = F.concat(
        F.lit(f"bad {topic} record at log partition "),
        F.col("log_partition").cast("string"),
        F.lit(" offset "),
        F.col("log_offset").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    return F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))


def valid_rows(classified: DataFrame, on_error: str, topic: str) -> DataFrame:
    """Valid rows of a classification; ``on_error="fail"`` raises on a bad one."""
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    if on_error == "fail":
        return classified.where(_bad_record_guard(topic))
    return classified.where(F.col("reason").isNull())


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Bad records, unchanged, with the reason they were rejected."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_readings(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    return valid_rows(classify_readings(raw), on_error, "reading").select(*READING_COLUMNS)


def decode_alerts(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    return valid_rows(classify_alerts(raw), on_error, "alert").select(*ALERT_COLUMNS)


def decode_station_feed(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    return valid_rows(classify_station_feed(raw), on_error, "station feed").select(*STATION_EVENT_COLUMNS)


def bad_readings(raw: DataFrame) -> DataFrame:
    return quarantine_rows(classify_readings(raw))


def bad_alerts(raw: DataFrame) -> DataFrame:
    return quarantine_rows(classify_alerts(raw))


def bad_station_feed(raw: DataFrame) -> DataFrame:
    return quarantine_rows(classify_station_feed(raw))
