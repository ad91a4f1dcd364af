"""The eleven standing reports over readings and alerts, and their relatives.

Reports 1 to 6 and 10 are keyed aggregates over one input. Reports 7, 8, 9
and 11 look at readings within ``BAND_SECONDS`` of an alert of the same station
id ("pairs"); they only need, per reading, how many alerts of each kind lie in
its band, which :func:`~weathervane.operators.band.band_match_counts` gives
without building the pairs. Results group by the station *name* or location
of the reading, so stations that share a name merge.

Functions named after a report take typed DataFrames; the ones that take
``(spark, source_dir)`` read and decode the archived topics themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.functions.formatting import number_to_text, to_fahrenheit
from weathervane.operators.aggregates import count_by, mean, mean_by, mean_of, reading_summary_by, temp_range_by
from weathervane.operators.band import band_join, band_match_counts, near_slots
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.operators import filters
from weathervane.operators.filters import RED, is_recent, is_type
from weathervane.plans.sql import BAND_PAIRS, CLASSIFIED_ALERTS, CLASSIFIED_READINGS, with_ctes
from weathervane.schemas import ALERT_COLUMNS, REPORT_COLUMNS
from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, read_topic
from weathervane.sources.workspace import new_run_dir, written

# Reporting moment used when none is given: the end of the archived two-week
# feed window. Recent alerts are those dated after it minus two hours.
DEFAULT_AS_OF = "2026-03-15T00:00:00"

# Report number -> (group column, result columns), as the result topics carry them.
REPORTS: dict[int, tuple[str, list[str]]] = {
    1: ("station", ["count"]),
    2: ("location", ["count"]),
    3: ("station", ["minTemp", "maxTemp"]),
    4: ("location", ["minTemperature", "maxTemperature"]),
    5: ("station", ["count"]),
    6: ("type", ["count"]),
    7: ("station", ["minTemperature"]),
    8: ("location", ["maxTemp"]),
    9: ("type", ["minTemp"]),
    10: ("station", ["averageTemp"]),
    11: ("station", ["averageTemp"]),
}

REPORT_NAMES = {
    1: "reading_count_by_station",
    2: "reading_count_by_location",
    3: "temp_range_by_station",
    4: "temp_range_by_location_f",
    5: "alert_count_by_station",
    6: "alert_count_by_type",
    7: "red_min_temp_by_station",
    8: "recent_max_temp_by_location",
    9: "red_min_temp_overall",
    10: "avg_temp_by_station",
    11: "recent_red_avg_temp_by_station",
}


# ---------------------------------------------------------------------------
# Reports over typed tables


def count_readings_by(readings: DataFrame, key: str) -> DataFrame:
    """Reports 1 and 2: readings per station name or location."""
    return count_by(readings, key)


def count_alerts_by(alerts: DataFrame, key: str) -> DataFrame:
    """Reports 5 and 6: alerts of any type per station name, or per type."""
    return count_by(alerts, key)


def red_min_by_station(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Report 7: per station name, the least reading within the band of a red alert."""
    near = band_match_counts(readings, alerts, {"n_red": is_type(RED)})
    return (
        near.where(F.col("n_red") > 0)
        .groupBy("station")
        .agg(F.min("temperature").alias("minTemperature"))
    )


def recent_max_by_location(readings: DataFrame, alerts: DataFrame, as_of: str | None) -> DataFrame:
    """Report 8: per location, the greatest reading within the band of a recent
    alert of any type."""
    near = band_match_counts(readings, alerts, {"n_recent": is_recent(as_of)})
    return (
        near.where(F.col("n_recent") > 0)
        .groupBy("location")
        .agg(F.max("temperature").alias("maxTemp"))
    )


def red_min_overall(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Report 9: the one least reading within the band of any red alert, under
    the group ``red``; no row when no reading is near a red alert."""
    near = band_match_counts(readings, alerts, {"n_red": is_type(RED)})
    return (
        near.where(F.col("n_red") > 0)
        .groupBy(F.lit(RED).alias("type"))
        .agg(F.min("temperature").alias("minTemp"))
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Mean in which each value counts ``weight`` times."""
    return F.sum(value * weight) / F.sum(weight)


def recent_red_mean_by_station(readings: DataFrame, alerts: DataFrame, as_of: str | None) -> DataFrame:
    """Report 11: per station name, the mean reading over pairs with a recent
    red alert; a reading near k such alerts counts k times."""
    near = band_match_counts(readings, alerts, {"n": is_type(RED) & is_recent(as_of)})
    return (
        near.where(F.col("n") > 0)
        .groupBy("station")
        .agg(
            mean(weighted_mean(F.col("temperature"), F.col("n")), F.min("temperature"), F.max("temperature")).alias(
                "averageTemp"
            )
        )
    )


def alert_reading_pairs_of(readings: DataFrame, alerts: DataFrame, as_of: str | None) -> DataFrame:
    """Every (alert, reading) pair in the band, with the alert's red and recent flags."""
    a = alerts.select(
        "station_id", "log_partition", "log_offset", "ts", "type", "alert_date",
        is_type(RED).alias("is_red"), is_recent(as_of).alias("is_recent"),
    )
    r = readings.select("station_id", "log_partition", "log_offset", "ts", "station", "location", "temperature")
    pairs = band_join(a, r)
    return pairs.select(
        "alert_log_partition",
        "alert_log_offset",
        "reading_log_partition",
        "reading_log_offset",
        "station_id",
        F.col("alert_ts"),
        F.col("reading_ts"),
        F.col("reading_station").alias("station"),
        F.col("reading_location").alias("location"),
        F.col("reading_temperature").alias("temperature"),
        F.col("alert_type").alias("type"),
        F.col("alert_alert_date").alias("alert_date"),
        F.col("alert_is_red").alias("is_red"),
        F.col("alert_is_recent").alias("is_recent"),
    )


def joined_reports_of_pairs(pairs: DataFrame) -> dict[int, DataFrame]:
    """Reports 7, 8, 9 and 11 from a pairs table; each pair weighs once."""
    red = pairs.where(F.col("is_red"))
    return {
        7: red.groupBy("station").agg(F.min("temperature").alias("minTemperature")),
        8: pairs.where(F.col("is_recent")).groupBy("location").agg(F.max("temperature").alias("maxTemp")),
        9: red.groupBy(F.lit(RED).alias("type")).agg(F.min("temperature").alias("minTemp")),
        11: pairs.where(F.col("is_red") & F.col("is_recent"))
        .groupBy("station")
        .agg(mean_of("temperature").alias("averageTemp")),
    }


def as_report_rows(report: int, result: DataFrame) -> DataFrame:
    """One report's result in the shared long layout: report, group, metric, value."""
    group, metrics = REPORTS[report]
    return result.select(
        F.lit(report).alias("report"),
        F.col(group).cast("string").alias("group_value"),
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ),
    ).select(*REPORT_COLUMNS)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# All reports from one decode of each input


def reading_band_statistics(
    readings: DataFrame, alerts: DataFrame, as_of: str | None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Partial statistics per (station, location) over all valid readings,
    including the band counts the joined reports need; ``by`` names further
    columns of the readings to keep apart.

    This is the one pass over the readings that feeds every reading report:
    stations keep one location per record, so (station, location) groups are
    few, and every report rolls up from them without reading the input again.
    """
    flags = {
        "n_red": is_type(RED),
        "n_recent": is_recent(as_of),
        "n_recent_red": is_type(RED) & is_recent(as_of),
    }
    near = band_match_counts(readings, alerts, flags, keep_unkeyed=True)
    t = F.col("temperature")
    return near.groupBy(*by, "station", "location").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(t).alias("lo"),
        F.max(t).alias("hi"),
        F.sum(t).alias("total"),
        F.min(F.when(F.col("n_red") > 0, t)).alias("red_lo"),
        F.max(F.when(F.col("n_recent") > 0, t)).alias("recent_hi"),
        F.sum(t * F.col("n_recent_red")).alias("rr_total"),
        F.sum("n_recent_red").alias("rr_n"),
    )


def report_rows_from_statistics(stats: DataFrame, alert_counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All eleven reports in the long layout from the (station, location)
    reading statistics and the (station, type) alert counts, for each value of the
    columns ``by``.

    One ``GROUPING SETS ((station), (location), ())`` aggregate rolls the
    statistics up to every station-keyed report (1, 3, 7, 10, 11), every
    location-keyed one (2, 4, 8) and the overall one (9) at once; another over
    (station), (type) gives reports 5 and 6. Each input is read by one chain of
    operators, so nothing upstream is computed twice. Rows of the conditional
    reports (7, 8, 9, 11) exist only for groups with a matching pair.
    """
    keys = list(by)
    sets = [[*keys, "station"], [*keys, "location"], keys]
    rolled = stats.groupingSets(sets, *keys, "station", "location").agg(
        F.grouping_id().alias("_set"),
        F.sum("n").alias("count"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("total").alias("total"),
        F.min("red_lo").alias("red_lo"),
        F.max("recent_hi").alias("recent_hi"),
        F.sum("rr_total").alias("rr_total"),
        F.sum("rr_n").alias("rr_n"),
    )
    lo_seeded = F.least(F.col("lo"), F.lit(1000.0))
    hi_seeded = F.greatest(F.col("hi"), F.lit(-1000.0))

    def rows(group: Column, entries: list[tuple[int, str, Column]]) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(n).alias("report"),
                    group.cast("string").alias("group_value"),
                    F.lit(m).alias("metric"),
                    v.cast("double").alias("value"),
                )
                for n, m, v in entries
            ]
        )

    by_station = rows(
        F.col("station"),
        [
            (1, "count", F.col("count")),
            (3, "minTemp", lo_seeded),
            (3, "maxTemp", hi_seeded),
            (7, "minTemperature", F.col("red_lo")),
            (10, "averageTemp", mean(F.col("total") / F.col("count"), F.col("lo"), F.col("hi"))),
            (11, "averageTemp", F.when(F.col("rr_n") > 0, (F.col("rr_total") / F.col("rr_n")))),
        ],
    )
    by_location = rows(
        F.col("location"),
        [
            (2, "count", F.col("count")),
            (4, "minTemperature", to_fahrenheit(lo_seeded)),
            (4, "maxTemperature", to_fahrenheit(hi_seeded)),
            (8, "maxTemp", F.col("recent_hi")),
        ],
    )
    overall = rows(F.lit(RED), [(9, "minTemp", F.col("red_lo"))])
    # grouping_id: 1 = grouped by station, 2 = by location, 3 = overall.
    reading_rows = rolled.select(
        *keys,
        F.inline(
            F.when(F.col("_set") == 1, by_station).when(F.col("_set") == 2, by_location).otherwise(overall)
        ),
    )
    counted = alert_counts.groupingSets([[*keys, "station"], [*keys, "type"]], *keys, "station", "type").agg(
        F.grouping_id().alias("_set"), F.sum("n").alias("count")
    )
    alert_rows = counted.select(
        *keys,
        F.inline(
            F.when(F.col("_set") == 1, rows(F.col("station"), [(5, "count", F.col("count"))])).otherwise(
                rows(F.col("type"), [(6, "count", F.col("count"))])
            )
        ),
    )
    return (
        reading_rows.unionByName(alert_rows)
        .where(F.col("value").isNotNull())
        .select(*keys, *REPORT_COLUMNS)
    )


def all_report_rows(readings: DataFrame, alerts: DataFrame, as_of: str | None) -> DataFrame:
    stats = reading_band_statistics(readings, alerts, as_of)
    alert_counts = alerts.groupBy("station", "type").agg(F.count(F.lit(1)).alias("n"))
    return report_rows_from_statistics(stats, alert_counts)


def run_all_reports(
    spark: SparkSession,
    raw_readings: DataFrame,
    raw_alerts: DataFrame,
    out_dir: str,
    as_of: str | None = DEFAULT_AS_OF,
    on_error: str = "drop",
) -> DataFrame:
    """Compute the eleven reports in one run and write each to its own table,
    ``<out_dir>/reports/report=<n>``; returns them read back in the long layout.

    Two jobs: alerts are decoded once into ``<out_dir>/alerts`` (the band
    counts and the alert counts both read them); then one job decodes the
    readings, counts alerts in each reading's band, aggregates to partial
    statistics per (station, location), rolls them up to every report and
    writes the results.
    """
    decode_alerts(raw_alerts, on_error).write.parquet(f"{out_dir}/alerts")
    alerts = spark.read.parquet(f"{out_dir}/alerts")
    readings = decode_readings(raw_readings, on_error)
    stats = reading_band_statistics(readings, alerts, as_of)
    alert_counts = alerts.groupBy("station", "type").agg(F.count(F.lit(1)).alias("n"))
    report_rows_from_statistics(stats, alert_counts).write.partitionBy("report").parquet(
        f"{out_dir}/reports"
    )
    return spark.read.parquet(f"{out_dir}/reports").select(
        F.col("report").cast("int").alias("report"), "group_value", "metric", "value"
    )


# Field names of each report's JSON records, and whether the value is a count.
def _record_json(report: int, metric: str) -> Column:
    group, _ = REPORTS[report]
    value = F.col("value").cast("long") if metric == "count" else number_to_text(F.col("value"))
    fields = [] if report == 9 else [F.col("group_value").alias(group)]
    return F.to_json(F.struct(*fields, value.alias(metric)))


def encode_report_rows(rows: DataFrame) -> DataFrame:
    """Each result row as a keyed JSON record: the key is the group, the value
    holds the group field and one result field. Counts are JSON numbers,
    temperatures JSON strings."""
    value = None
    for report, (_, metrics) in sorted(REPORTS.items()):
        for m in metrics:
            cond = (F.col("report") == F.lit(report)) & (F.col("metric") == F.lit(m))
            value = F.when(cond, _record_json(report, m)) if value is None else value.when(cond, _record_json(report, m))
    return rows.select("report", F.col("group_value").alias("key"), F.col("metric").alias("field"), value.alias("value"))


def write_result_topics(records: DataFrame, out_dir: str) -> None:
    """Append encoded result records, one folder per report topic."""
    records.write.mode("append").partitionBy("report").parquet(out_dir)


# ---------------------------------------------------------------------------
# Jobs over the archived topics. Single reports and the pairs table are written
# to a new run folder and returned from there.


def _inputs(spark: SparkSession, source_dir: str, on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    readings = decode_readings(read_topic(spark, source_dir, READINGS_TOPIC), on_error)
    alerts = decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC), on_error)
    return readings, alerts


def _inputs_near(spark: SparkSession, source_dir: str, kind: Column) -> tuple[DataFrame, DataFrame]:
    """The alerts of one kind, written once, and the readings that may lie near them."""
    alerts = written(_alerts(spark, source_dir).where(kind), "alerts-of-interest")
    return near_slots(_readings(spark, source_dir), alerts), alerts


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_readings(read_topic(spark, source_dir, READINGS_TOPIC))


def _alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_alerts(read_topic(spark, source_dir, ALERTS_TOPIC))


def reading_count_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 1: readings per station name over the whole history."""
    return written(count_readings_by(_readings(spark, source_dir), "station"), "reading-count-by-station")


def reading_count_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 2: readings per location over the whole history."""
    return written(count_readings_by(_readings(spark, source_dir), "location"), "reading-count-by-location")


def temp_range_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 3: seeded lowest and highest Celsius temperature per station name."""
    return written(temp_range_by(_readings(spark, source_dir), "station"), "temp-range-by-station")


def temp_range_by_location_f(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 4: seeded lowest and highest temperature per location, in Fahrenheit."""
    return written(temp_range_by(_readings(spark, source_dir), "location", fahrenheit=True), "temp-range-by-location-f")


def alert_count_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 5: alerts of any type per station name."""
    return written(count_alerts_by(_alerts(spark, source_dir), "station"), "alert-count-by-station")


def alert_count_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 6: alerts per exact type text."""
    return written(count_alerts_by(_alerts(spark, source_dir), "type"), "alert-count-by-type")


def red_min_temp_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 7: least reading near a red alert, per station name."""
    return written(red_min_by_station(*_inputs(spark, source_dir)), "red-min-temp-by-station")


def recent_max_temp_by_location(
    spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Report 8: greatest reading near a recent alert of any type, per location."""
    readings, alerts = _inputs_near(spark, source_dir, is_recent(as_of))
    return written(recent_max_by_location(readings, alerts, as_of), "recent-max-temp-by-location")


def red_min_temp_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 9: the single least reading near any red alert."""
    return written(red_min_overall(*_inputs(spark, source_dir)), "red-min-temp-overall")


def avg_temp_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 10: mean temperature per station name."""
    return written(mean_by(_readings(spark, source_dir), "station"), "avg-temp-by-station")


def recent_red_avg_temp_by_station(
    spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Report 11: pair-weighted mean reading near recent red alerts, per station name."""
    readings, alerts = _inputs_near(spark, source_dir, is_type(RED) & is_recent(as_of))
    return written(recent_red_mean_by_station(readings, alerts, as_of), "recent-red-avg-temp-by-station")


def station_reading_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, unseeded range and mean of readings per station name, together."""
    return reading_summary_by(_readings(spark, source_dir), "station")


def location_reading_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and unseeded range in Celsius and Fahrenheit per location, together."""
    return reading_summary_by(_readings(spark, source_dir), "location", fahrenheit=True)


def red_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid alerts whose type is exactly ``red``."""
    return filters.alerts_of_type(_alerts(spark, source_dir), RED).select(*ALERT_COLUMNS)


def recent_alerts(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Valid alerts dated after ``as_of`` minus two hours, any type."""
    return filters.recent_alerts(_alerts(spark, source_dir), as_of).select(*ALERT_COLUMNS)


def recent_red_alerts(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Valid red alerts dated after ``as_of`` minus two hours."""
    return filters.recent_alerts_of_type(_alerts(spark, source_dir), as_of, RED).select(*ALERT_COLUMNS)


def alert_reading_pairs(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Every alert matched to every reading of the same station id within the band."""
    readings, alerts = _inputs(spark, source_dir)
    return written(alert_reading_pairs_of(readings, alerts, as_of), "alert-reading-pairs")


def weather_reports_all(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """All eleven reports in one run, each written to its own table under a
    new folder in the shared checkpoint area; returned in the long layout."""
    out = new_run_dir(spark, "weather-reports")
    return run_all_reports(
        spark,
        read_topic(spark, source_dir, READINGS_TOPIC),
        read_topic(spark, source_dir, ALERTS_TOPIC),
        out,
        as_of,
    )


def report_results_encode(spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Every report result as the keyed JSON record its result topic carries,
    from one run of all reports; the records are written to one topic folder
    per report (``<run folder>/topics/report=<n>``) and returned from there."""
    out = new_run_dir(spark, "report-records")
    rows = run_all_reports(
        spark,
        read_topic(spark, source_dir, READINGS_TOPIC),
        read_topic(spark, source_dir, ALERTS_TOPIC),
        out,
        as_of,
    )
    write_result_topics(encode_report_rows(rows).drop("field"), f"{out}/topics")
    return spark.read.parquet(f"{out}/topics").select(F.col("report").cast("int").alias("report"), "key", "value")


def joined_reports_from_pairs(
    spark: SparkSession, source_dir: str, as_of: str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Second stage after the join: store the pairs table, then aggregate it
    into reports 7, 8, 9 and 11, each written to its own table
    ``<run folder>/reports/report=<n>``."""
    out = new_run_dir(spark, "joined-reports")
    readings, alerts = _inputs(spark, source_dir)
    pairs = alert_reading_pairs_of(readings, alerts, as_of)
    pairs.write.parquet(f"{out}/pairs")
    reports = joined_reports_of_pairs(spark.read.schema(pairs.schema).parquet(f"{out}/pairs"))
    rows = union_all([as_report_rows(n, reports[n]) for n in sorted(reports)])
    rows.write.partitionBy("report").parquet(f"{out}/reports")
    return spark.read.schema(rows.schema).parquet(f"{out}/reports").select("report", "group_value", "metric", "value")


# ---------------------------------------------------------------------------
# Reference SQL

_RECENT = "alert_date > TIMESTAMP '2026-03-15 00:00:00' - INTERVAL 2 HOUR"

READING_COUNT_BY_STATION_SQL = with_ctes(
    CLASSIFIED_READINGS, query="SELECT station, count(*) AS count FROM valid_readings GROUP BY station"
)
READING_COUNT_BY_LOCATION_SQL = with_ctes(
    CLASSIFIED_READINGS, query="SELECT location, count(*) AS count FROM valid_readings GROUP BY location"
)
TEMP_RANGE_BY_STATION_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""SELECT station, least(min(temperature), 1000.0) AS minTemp,
                    greatest(max(temperature), -1000.0) AS maxTemp
             FROM valid_readings GROUP BY station""",
)
TEMP_RANGE_BY_LOCATION_F_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""SELECT location,
                    least(min(temperature), 1000.0) * 9.0 / 5.0 + 32.0 AS minTemperature,
                    greatest(max(temperature), -1000.0) * 9.0 / 5.0 + 32.0 AS maxTemperature
             FROM valid_readings GROUP BY location""",
)
ALERT_COUNT_BY_STATION_SQL = with_ctes(
    CLASSIFIED_ALERTS, query="SELECT station, count(*) AS count FROM valid_alerts GROUP BY station"
)
ALERT_COUNT_BY_TYPE_SQL = with_ctes(
    CLASSIFIED_ALERTS, query="SELECT type, count(*) AS count FROM valid_alerts GROUP BY type"
)
RED_MIN_TEMP_BY_STATION_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    BAND_PAIRS,
    query="SELECT station, min(temperature) AS minTemperature FROM pairs WHERE is_red GROUP BY station",
)
RECENT_MAX_TEMP_BY_LOCATION_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    BAND_PAIRS,
    query="SELECT location, max(temperature) AS maxTemp FROM pairs WHERE is_recent GROUP BY location",
)
RED_MIN_TEMP_OVERALL_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    BAND_PAIRS,
    query="SELECT 'red' AS type, min(temperature) AS minTemp FROM pairs WHERE is_red GROUP BY 1",
)
AVG_TEMP_BY_STATION_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""SELECT station,
                    CAST(sum(CAST(temperature AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS averageTemp
             FROM valid_readings GROUP BY station""",
)
RECENT_RED_AVG_TEMP_BY_STATION_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    BAND_PAIRS,
    query="""SELECT station,
                    CAST(sum(CAST(temperature AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS averageTemp
             FROM pairs WHERE is_red AND is_recent GROUP BY station""",
)
STATION_READING_SUMMARY_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""SELECT station, count(*) AS reading_count, min(temperature) AS min_temp,
                    max(temperature) AS max_temp,
                    CAST(sum(CAST(temperature AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_temp
             FROM valid_readings GROUP BY station""",
)
LOCATION_READING_SUMMARY_SQL = with_ctes(
    CLASSIFIED_READINGS,
    query="""SELECT location, count(*) AS reading_count, min(temperature) AS min_temp,
                    max(temperature) AS max_temp,
                    min(temperature) * 9.0 / 5.0 + 32.0 AS min_temp_f,
                    max(temperature) * 9.0 / 5.0 + 32.0 AS max_temp_f
             FROM valid_readings GROUP BY location""",
)
RED_ALERTS_SQL = with_ctes(CLASSIFIED_ALERTS, query="SELECT * FROM valid_alerts WHERE type = 'red'")
RECENT_ALERTS_SQL = with_ctes(CLASSIFIED_ALERTS, query=f"SELECT * FROM valid_alerts WHERE {_RECENT}")
RECENT_RED_ALERTS_SQL = with_ctes(
    CLASSIFIED_ALERTS, query=f"SELECT * FROM valid_alerts WHERE type = 'red' AND {_RECENT}"
)
ALERT_READING_PAIRS_SQL = with_ctes(
    CLASSIFIED_READINGS, CLASSIFIED_ALERTS, BAND_PAIRS, query="SELECT * FROM pairs"
)

# All eleven reports in the long layout (a query over the CTEs above).
ALL_REPORT_ROWS_QUERY = """
SELECT 1 AS report, station AS group_value, 'count' AS metric, count(*)::DOUBLE AS value
  FROM valid_readings GROUP BY station
UNION ALL SELECT 2, location, 'count', count(*)::DOUBLE FROM valid_readings GROUP BY location
UNION ALL SELECT 3, station, 'minTemp', least(min(temperature), 1000.0) FROM valid_readings GROUP BY station
UNION ALL SELECT 3, station, 'maxTemp', greatest(max(temperature), -1000.0) FROM valid_readings GROUP BY station
UNION ALL SELECT 4, location, 'minTemperature', least(min(temperature), 1000.0) * 9.0 / 5.0 + 32.0
  FROM valid_readings GROUP BY location
UNION ALL SELECT 4, location, 'maxTemperature', greatest(max(temperature), -1000.0) * 9.0 / 5.0 + 32.0
  FROM valid_readings GROUP BY location
UNION ALL SELECT 5, station, 'count', count(*)::DOUBLE FROM valid_alerts GROUP BY station
UNION ALL SELECT 6, type, 'count', count(*)::DOUBLE FROM valid_alerts GROUP BY type
UNION ALL SELECT 7, station, 'minTemperature', min(temperature) FROM pairs WHERE is_red GROUP BY station
UNION ALL SELECT 8, location, 'maxTemp', max(temperature) FROM pairs WHERE is_recent GROUP BY location
UNION ALL SELECT 9, 'red', 'minTemp', min(temperature) FROM pairs WHERE is_red GROUP BY 2
UNION ALL SELECT 10, station, 'averageTemp',
       CAST(sum(CAST(temperature AS DECIMAL(18,4))) AS DOUBLE) / count(*) FROM valid_readings GROUP BY station
UNION ALL SELECT 11, station, 'averageTemp',
       CAST(sum(CAST(temperature AS DECIMAL(18,4))) AS DOUBLE) / count(*)
  FROM pairs WHERE is_red AND is_recent GROUP BY station
"""

WEATHER_REPORTS_ALL_SQL = with_ctes(CLASSIFIED_READINGS, CLASSIFIED_ALERTS, BAND_PAIRS, query=ALL_REPORT_ROWS_QUERY)

JOINED_REPORTS_FROM_PAIRS_SQL = with_ctes(
    CLASSIFIED_READINGS,
    CLASSIFIED_ALERTS,
    BAND_PAIRS,
    query="SELECT * FROM (" + ALL_REPORT_ROWS_QUERY + ") r WHERE report IN (7, 8, 9, 11)",
)
