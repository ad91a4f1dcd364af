"""Alerts matched to readings of the same station id within a time band.

A plain equi-join on the station id puts every reading and alert of a station
in one task and compares all of their pairs; a station holding a large share of
the log would then dominate the job quadratically. Both operators here key on
``(station_id, slot)`` instead, where ``slot`` is the band-wide slice of record
time a record falls in. A reading can only meet alerts in its own slot and the
two next to it, so each alert is copied into those three slots; every pair then
meets in exactly one place, and a busy station spreads over as many tasks as it
has busy slots.

* :func:`band_join` emits every (alert, reading) pair - the pairs table.
* :func:`band_match_counts` counts, per reading, the alerts of each kind inside
  its band with a sliding range window over the same keys. Reports that only
  need a minimum, maximum or a pair-weighted mean use it and never build the
  pairs, so their cost stays linear in the input however dense the alerts are.
* :func:`near_slots` leaves out readings far from all alerts beforehand, for
  reports about a short time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAND_SECONDS = 10
_MICROS = 1_000_000


def _slot(t_us: Column, width_us: int) -> Column:
    """Start, in microseconds, of the band-wide slot holding a time; exact
    integer arithmetic for any sign."""
    return t_us - F.pmod(t_us, F.lit(width_us))


def _with_slot(df: DataFrame, width_us: int) -> DataFrame:
    t = F.unix_micros(F.col("ts"))
    return df.withColumn("_t", t).withColumn("_slot", _slot(F.col("_t"), width_us))


def _with_neighbor_slots(df: DataFrame, width_us: int) -> DataFrame:
    t = F.unix_micros(F.col("ts"))
    s = _slot(t, width_us)
    w = F.lit(width_us)
    return df.withColumn("_t", t).withColumn("_slot", F.explode(F.array(s - w, s, s + w)))


def band_join(
    alerts: DataFrame,
    readings: DataFrame,
    band_seconds: int = BAND_SECONDS,
    key: str = "station_id",
) -> DataFrame:
    """Every alert and reading with equal non-null keys and record times at
    most ``band_seconds`` apart, both ends inclusive.

    Column names of the two sides are prefixed with ``alert_`` and ``reading_``
    except the key, which appears once.
    """
    width = band_seconds * _MICROS
    a = _with_neighbor_slots(alerts.where(F.col(key).isNotNull()), width)
    r = _with_slot(readings.where(F.col(key).isNotNull()), width)
    a = a.select(
        F.col(key).alias("_k"),
        "_slot",
        F.col("_t").alias("_at"),
        *[F.col(c).alias(f"alert_{c}") for c in alerts.columns if c != key],
    )
    r = r.select(
        F.col(key).alias("_rk"),
        F.col("_slot").alias("_rslot"),
        F.col("_t").alias("_rt"),
        *[F.col(c).alias(f"reading_{c}") for c in readings.columns if c != key],
    )
    cond = (
        (F.col("_slot") == F.col("_rslot"))
        & (F.col("_k") == F.col("_rk"))
        & (F.abs(F.col("_at") - F.col("_rt")) <= F.lit(width))
    )
    joined = a.join(r, cond, "inner")
    return joined.withColumnRenamed("_k", key).drop("_rk", "_slot", "_rslot", "_at", "_rt")


def near_slots(
    readings: DataFrame, alerts: DataFrame, band_seconds: int = BAND_SECONDS, key: str = "station_id"
) -> DataFrame:
    """The readings that share a slot with an alert of the same key, or lie in one next to it.

    These are all that can lie within the band of an alert. Where the alerts are
    few, a broadcast of their slots spares the others any shuffle. Readings with a
    null key are left out.
    """
    width = band_seconds * _MICROS
    slots = _with_neighbor_slots(alerts.where(F.col(key).isNotNull()), width)
    slots = slots.select(F.col(key).alias("_k"), F.col("_slot").alias("_near")).distinct()
    same = (F.col(key) == F.col("_k")) & (_slot(F.unix_micros("ts"), width) == F.col("_near"))
    return readings.join(slots, same, "left_semi")


def band_match_counts(
    readings: DataFrame,
    alerts: DataFrame,
    counts: dict[str, Column],
    band_seconds: int = BAND_SECONDS,
    key: str = "station_id",
    keep_unkeyed: bool = False,
) -> DataFrame:
    """Readings, each with one column per entry of ``counts``: the number of
    alerts of the same key, within the band, for which that entry's condition
    (over alert columns) holds.

    Readings with a null key never match; they are dropped unless
    ``keep_unkeyed``, in which case they come back with zero counts. Alerts
    matching none of the conditions are dropped before the shuffle.
    """
    width = band_seconds * _MICROS
    names = list(counts)
    any_kind = None
    for c in counts.values():
        any_kind = c if any_kind is None else (any_kind | c)
    flagged = alerts.where(F.col(key).isNotNull() & any_kind).select(
        F.col(key),
        F.col("ts"),
        *[F.when(counts[n], F.lit(1)).otherwise(F.lit(0)).alias(n) for n in names],
    )
    a = _with_neighbor_slots(flagged, width).select(
        F.col(key), "_slot", "_t", F.lit(False).alias("_is_reading"), *names
    )
    r_cols = [c for c in readings.columns if c != key]
    r = _with_slot(readings.where(F.col(key).isNotNull()), width)
    r = r.select(
        F.col(key),
        "_slot",
        "_t",
        F.lit(True).alias("_is_reading"),
        *[F.lit(0).alias(n) for n in names],
        *[F.col(c) for c in r_cols],
    )
    a = a.select(*a.columns, *[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in r_cols])
    both = r.unionByName(a)
    # Two growing frames cost one step a row each; a sliding one is summed anew for every row.
    # The slot comes first: a sort compares numbers faster than texts, and few rows share one.
    w = Window.partitionBy("_slot", key).orderBy("_t")
    upto = w.rangeBetween(Window.unboundedPreceding, width)
    before = w.rangeBetween(Window.unboundedPreceding, -width - 1)
    counted = both.select(
        "*",
        *[(F.sum(n).over(upto) - F.coalesce(F.sum(n).over(before), F.lit(0))).alias(f"_{n}") for n in names],
    )
    matched = counted.where(F.col("_is_reading")).select(
        F.col(key),
        *[F.col(c) for c in r_cols],
        *[F.col(f"_{n}").cast("long").alias(n) for n in names],
    )
    if not keep_unkeyed:
        return matched
    unkeyed = readings.where(F.col(key).isNull()).select(*[c for c in matched.columns if c not in names])
    return matched.unionByName(unkeyed.select("*", *[F.lit(0).cast("long").alias(n) for n in names]))
