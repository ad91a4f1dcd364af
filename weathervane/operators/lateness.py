"""How late records arrive in each log partition, against a lateness allowance.

Within a log partition, records sit in arrival order (offset). A record is late
when its record time is more than ``delay`` behind the greatest record time of
the records logged before it - exactly the records a streaming join with that
watermark delay would drop. The running maximum over earlier offsets is a
prefix scan, chunked by offset so a partition is not scanned by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathervane.operators.changelog import Running, offset_chunk, running_aggregates

DEFAULT_DELAY_SECONDS = 21
CHUNK_OFFSETS = 100_000


def with_earlier_maximum(raw: DataFrame, chunk_size: int = CHUNK_OFFSETS) -> DataFrame:
    """Records with ``_earlier_max``, the greatest record time (microseconds) logged
    before them in their log partition; null for the first. ``_us`` is their own."""
    return running_aggregates(
        raw.withColumn("_us", F.unix_micros(F.col("ts"))),
        group=["log_partition"],
        order=["log_offset"],
        chunk=offset_chunk("log_offset", chunk_size),
        aggs={"_earlier_max": Running("max", "_us")},
        inclusive=False,
    )


def late_records(raw: DataFrame, delay_seconds: float = DEFAULT_DELAY_SECONDS, chunk_size: int = CHUNK_OFFSETS) -> DataFrame:
    """Log positions of the records that are late."""
    scanned = with_earlier_maximum(raw.select("log_partition", "log_offset", "ts"), chunk_size)
    late = F.col("_earlier_max") - F.col("_us") > F.lit(round(delay_seconds * 1_000_000))
    return scanned.where(late).select("log_partition", "log_offset")


def lateness_by_partition(
    raw: DataFrame,
    source: str,
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
    chunk_size: int = CHUNK_OFFSETS,
) -> DataFrame:
    """Per log partition: record count, late records, and the greatest lag in
    seconds behind the earlier maximum record time (0 when none lags)."""
    scanned = with_earlier_maximum(raw.select("log_partition", "log_offset", "ts"), chunk_size)
    scanned = scanned.withColumn("source", F.lit(source))
    lag = F.greatest(F.col("_earlier_max") - F.col("_us"), F.lit(0)).cast("double") / F.lit(1e6)
    delay_us = int(round(delay_seconds * 1_000_000))
    return scanned.groupBy("source", "log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_us") < F.col("_earlier_max") - F.lit(delay_us), 1)).alias(
            "late_records"
        ),
        F.coalesce(F.max(lag), F.lit(0.0)).alias("max_lag_seconds"),
    )
