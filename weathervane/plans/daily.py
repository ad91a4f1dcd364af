"""The eleven reports per day, brought up to date with each load of records.

A :class:`DailyReports` folder holds the typed records of all loads by day, and for each
day small partial statistics per station and location, from which every report of a day
or of the whole history follows. A load decodes its own records, then counts anew the
days that they touch: their own days, and the day before or after where an alert lies
within the band of midnight. Other days are not read.

Loads follow the log: what lies at or before the last counted position of a log partition
is skipped, so a load given twice changes nothing. A load counts from the moment its
positions are written, as its last step; what an interrupted one left behind is ignored.
"""

from __future__ import annotations

import time
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weathervane.operators.band import BAND_SECONDS
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans.reports import reading_band_statistics, report_rows_from_statistics
from weathervane.schemas import ALERTS, READINGS
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC
from weathervane.sources.workspace import make_folder, unsorted_writes

POSITIONS = "load long, topic string, log_partition int, last long"


def _alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("day", "station", "type").agg(F.count("*").alias("n"))


class DailyReports:
    """Reports per day under the folder ``root``, all for one reporting moment ``as_of``."""

    def __init__(self, spark: SparkSession, root: str, as_of: str | None):
        self.spark, self.root, self.as_of = spark, root.rstrip("/"), as_of

    def _positions(self) -> DataFrame:
        """The last counted offset of each log partition, for every load that was completed."""
        try:
            return self.spark.read.schema(POSITIONS).parquet(f"{self.root}/positions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], POSITIONS)

    def _new_records(self, raw: DataFrame, topic: str) -> DataFrame:
        counted = self._positions().where(F.col("topic") == topic).groupBy("log_partition").agg(F.max("last").alias("last"))
        later = F.col("log_offset") > F.coalesce("last", F.lit(-1))
        return raw.join(F.broadcast(counted), "log_partition", "left").where(later).drop("last")  # a row a log partition

    def _table(self, name: str, loads: list[int]) -> DataFrame:
        """Rows of these loads; none before the first one."""
        day = F.to_date("ts").alias("day")
        readings, alerts = (self.spark.createDataFrame([], s).select("*", day) for s in (READINGS, ALERTS))
        rows = {"readings": readings, "alerts": alerts, "alert-counts": _alert_counts(alerts)}
        rows = rows.get(name) or reading_band_statistics(readings, alerts, self.as_of, by=("day",))
        make_folder(self.spark, f"{self.root}/{name}")
        schema = StructType([*rows.schema.fields, StructField("load", LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(F.col("load").isin(loads))

    def _write(self, rows: DataFrame, name: str, load: int) -> None:
        with unsorted_writes(self.spark):
            rows.write.partitionBy("day").parquet(f"{self.root}/{name}/load={load}")

    def add(self, raw_readings: DataFrame, raw_alerts: DataFrame) -> list[date]:
        """Counts the new records of both topics; returns the days that changed."""
        new = {READINGS_TOPIC: self._new_records(raw_readings, READINGS_TOPIC), ALERTS_TOPIC: self._new_records(raw_alerts, ALERTS_TOPIC)}
        ends = [r.groupBy("log_partition").agg(F.max("log_offset").alias("last")).withColumn("topic", F.lit(t)) for t, r in new.items()]
        ends = ends[0].unionByName(ends[1]).collect()
        if not ends:
            return []
        load = time.time_ns()
        loads = [r.load for r in self._positions().select("load").distinct().collect()] + [load]
        day = F.to_date("ts").alias("day")
        self._write(decode_readings(new[READINGS_TOPIC]).select("*", day), "readings", load)
        self._write(decode_alerts(new[ALERTS_TOPIC]).select("*", day), "alerts", load)

        readings, alerts = self._table("readings", loads), self._table("alerts", loads)
        fresh = alerts.where(F.col("load") == load)
        band = F.expr(f"INTERVAL {BAND_SECONDS} SECONDS")
        near = fresh.select(F.explode(F.array(F.to_date(F.col("ts") - band), F.to_date(F.col("ts") + band))).alias("day"))
        days = sorted(r.day for r in readings.where(F.col("load") == load).select("day").union(near).distinct().collect())
        around = sorted({d + timedelta(days=n) for d in days for n in (-1, 0, 1)})
        touched = readings.where(F.col("day").isin(days)).drop("load")
        stats = reading_band_statistics(touched, alerts.where(F.col("day").isin(around)), self.as_of, by=("day",))
        self._write(stats, "statistics", load)
        alert_days = sorted(r.day for r in fresh.select("day").distinct().collect())
        self._write(_alert_counts(alerts.where(F.col("day").isin(alert_days))), "alert-counts", load)

        rows = [(load, r.topic, r.log_partition, r.last) for r in ends]
        self.spark.createDataFrame(rows, POSITIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/positions")
        return sorted({*days, *alert_days})

    def _newest(self, name: str) -> DataFrame:
        """For each day the rows of the last load that counted it."""
        rows = self._table(name, [r.load for r in self._positions().select("load").distinct().collect()])
        return rows.join(rows.groupBy("day").agg(F.max("load").alias("load")), ["day", "load"])

    def by_day(self) -> DataFrame:
        """day, report, group_value, metric and value."""
        return report_rows_from_statistics(self._newest("statistics"), self._newest("alert-counts"), by=("day",))

    def over_all_days(self) -> DataFrame:
        """The reports over the whole history, from the days' statistics alone."""
        return report_rows_from_statistics(self._newest("statistics"), self._newest("alert-counts"))
