"""Keyed aggregates: counts, seeded and plain extremes, exact means.

Each is a single ``groupBy().agg()``, so Spark aggregates partially on the map
side and shuffles one small row per key and partition; several reports over the
same key share one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane.functions.formatting import to_fahrenheit

MIN_SEED = 1000.0
MAX_SEED = -1000.0


def count_rows() -> Column:
    """Counts records, repeats included."""
    return F.count(F.lit(1))


def seeded_min(col: str | Column, seed: float = MIN_SEED) -> Column:
    """The smaller of ``seed`` and the least value."""
    return F.least(F.min(col), F.lit(seed))


def seeded_max(col: str | Column, seed: float = MAX_SEED) -> Column:
    """The larger of ``seed`` and the greatest value."""
    return F.greatest(F.max(col), F.lit(seed))


def mean(value: Column, least: Column, greatest: Column) -> Column:
    """A mean kept between the least and greatest value, which rounding could pass."""
    return F.least(F.greatest(value, least), greatest)


def mean_of(col: str) -> Column:
    return mean(F.avg(col), F.min(col), F.max(col))


def aggregate_by(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    return df.groupBy(key).agg(*[c.alias(name) for name, c in aggs.items()])


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    return aggregate_by(df, key, **{name: count_rows()})


def temp_range_by(df: DataFrame, key: str, fahrenheit: bool = False) -> DataFrame:
    """Seeded minimum and maximum temperature per key; in Fahrenheit the
    conversion happens after aggregating, as the report defines it."""
    lo, hi = seeded_min("temperature"), seeded_max("temperature")
    if fahrenheit:
        return aggregate_by(df, key, minTemperature=to_fahrenheit(lo), maxTemperature=to_fahrenheit(hi))
    return aggregate_by(df, key, minTemp=lo, maxTemp=hi)


def mean_by(df: DataFrame, key: str, name: str = "averageTemp") -> DataFrame:
    return aggregate_by(df, key, **{name: mean_of("temperature")})


def reading_summary_by(df: DataFrame, key: str, fahrenheit: bool = False) -> DataFrame:
    """Count, unseeded range and mean of readings per key in one aggregate."""
    aggs = {
        "reading_count": count_rows(),
        "min_temp": F.min("temperature"),
        "max_temp": F.max("temperature"),
    }
    if fahrenheit:
        out = aggregate_by(df, key, **aggs)
        return out.withColumn("min_temp_f", to_fahrenheit(F.col("min_temp"))).withColumn(
            "max_temp_f", to_fahrenheit(F.col("max_temp"))
        )
    aggs["avg_temp"] = mean_of("temperature")
    return aggregate_by(df, key, **aggs)
