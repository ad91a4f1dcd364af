"""Every batch job against its reference SQL in DuckDB over the same tables:
the smallest scale and the copy with nulls, repeats and repeated keys."""

import os

import pytest

from tests.conftest import duck, normalized, same_rows
from weathervane.plans import changelogs, records, reports, stations

JOBS = [
    (records.readings_decode, records.READINGS_DECODE_SQL),
    (records.alerts_decode, records.ALERTS_DECODE_SQL),
    (records.station_feed_decode, records.STATION_FEED_DECODE_SQL),
    (records.bad_reading_records, records.BAD_READING_RECORDS_SQL),
    (records.bad_alert_records, records.BAD_ALERT_RECORDS_SQL),
    (records.bad_station_feed_records, records.BAD_STATION_FEED_RECORDS_SQL),
    (records.record_validation_summary, records.RECORD_VALIDATION_SUMMARY_SQL),
    (reports.reading_count_by_station, reports.READING_COUNT_BY_STATION_SQL),
    (reports.reading_count_by_location, reports.READING_COUNT_BY_LOCATION_SQL),
    (reports.temp_range_by_station, reports.TEMP_RANGE_BY_STATION_SQL),
    (reports.temp_range_by_location_f, reports.TEMP_RANGE_BY_LOCATION_F_SQL),
    (reports.alert_count_by_station, reports.ALERT_COUNT_BY_STATION_SQL),
    (reports.alert_count_by_type, reports.ALERT_COUNT_BY_TYPE_SQL),
    (reports.red_min_temp_by_station, reports.RED_MIN_TEMP_BY_STATION_SQL),
    (reports.recent_max_temp_by_location, reports.RECENT_MAX_TEMP_BY_LOCATION_SQL),
    (reports.red_min_temp_overall, reports.RED_MIN_TEMP_OVERALL_SQL),
    (reports.avg_temp_by_station, reports.AVG_TEMP_BY_STATION_SQL),
    (reports.recent_red_avg_temp_by_station, reports.RECENT_RED_AVG_TEMP_BY_STATION_SQL),
    (reports.station_reading_summary, reports.STATION_READING_SUMMARY_SQL),
    (reports.location_reading_summary, reports.LOCATION_READING_SUMMARY_SQL),
    (reports.red_alerts, reports.RED_ALERTS_SQL),
    (reports.recent_alerts, reports.RECENT_ALERTS_SQL),
    (reports.recent_red_alerts, reports.RECENT_RED_ALERTS_SQL),
    (reports.alert_reading_pairs, reports.ALERT_READING_PAIRS_SQL),
    (reports.weather_reports_all, reports.WEATHER_REPORTS_ALL_SQL),
    (reports.joined_reports_from_pairs, reports.JOINED_REPORTS_FROM_PAIRS_SQL),
    (changelogs.station_running_stats, changelogs.STATION_RUNNING_STATS_SQL),
    (changelogs.location_running_stats, changelogs.LOCATION_RUNNING_STATS_SQL),
    (changelogs.station_alert_running_counts, changelogs.STATION_ALERT_RUNNING_COUNTS_SQL),
    (changelogs.alert_type_running_counts, changelogs.ALERT_TYPE_RUNNING_COUNTS_SQL),
    (changelogs.late_records_by_partition, changelogs.LATE_RECORDS_BY_PARTITION_SQL),
    (stations.station_table_load, stations.STATION_TABLE_LOAD_SQL),
    (stations.station_feed_latest, stations.STATION_FEED_LATEST_SQL),
]


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("source_dir", _dirs(), ids=lambda d: os.path.basename(d))
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, source_dir, job, sql):
    got = normalized(job(spark, source_dir).collect())
    want = normalized(duck(source_dir).execute(sql).fetchall())
    assert same_rows(got, want)
    assert len(got) > 0
