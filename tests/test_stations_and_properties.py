"""Station table jobs, round trips, and relations that hold between reports."""

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import raw, same_rows
from weathervane.operators.decode import decode_station_feed
from weathervane.plans import reports as R
from weathervane.plans.records import readings_decode
from weathervane.plans.stations import checked_stations, fanout_records, fanout_rows, publish_stations
from weathervane.operators.decode import decode_readings


def test_station_key_check(spark):
    # Station rows here and below are made up for the test.
    ok = spark.createDataFrame([(1, "a ", None), (2, None, "x")], "id long, name string, location string")
    assert sorted(tuple(r) for r in checked_stations(ok).collect()) == [(1, "a ", None), (2, None, "x")]
    dup = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "id long, name string, location string")
    with pytest.raises(PySparkException):
        checked_stations(dup).collect()
    null = spark.createDataFrame([(None, "a", "x")], "id long, name string, location string")
    with pytest.raises(PySparkException):
        checked_stations(null).collect()


def test_publish_then_decode_round_trips(spark):
    stations = spark.createDataFrame(
        [(17, "Ünïcode station ", None), (18, None, "x"), (19, 'quote"d', "y")], "id long, name string, location string"
    )
    published = publish_stations(stations)
    for r in published.collect():
        payload = json.loads(r.value)["payload"]
        assert set(payload) == {"id", "name", "location"} and payload["id"] == r.station_id
    feed = published.select(
        F.col("station_id").cast("string").alias("key"), "value",
        F.current_timestamp().alias("ts"), F.lit(0).alias("log_partition"), F.col("station_id").alias("log_offset"),
    )
    back = decode_station_feed(feed).select(F.col("station_id").cast("long").alias("id"), F.col("station").alias("name"), "location")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, stations.collect()), key=repr)


def test_fanout_gives_one_reading_and_one_alert(spark):
    feed = raw(spark, [(None, '{"payload":{"id":%d,"name":"s","location":"x"}}' % i, i) for i in range(50)] + [(None, None, 1)])
    rows = fanout_rows(decode_station_feed(feed))
    assert rows.count() == 100
    readings = rows.where("kind = 'reading'").collect()
    assert all(-10.0 <= float(r.temperature) <= 51.0 and len(r.temperature.split(".")[1]) == 1 for r in readings)
    assert {r.type for r in rows.where("kind = 'alert'").collect()} <= {"green", "red"}
    # The records decode as valid readings on the readings topic.
    assert decode_readings(fanout_records(rows, "reading")).count() == 50
    # Deterministic: a second run gives the same values.
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, fanout_rows(decode_station_feed(feed)).collect()), key=repr)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _d(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_report_relations(spark, sf):
    by_station = R.reading_count_by_station(spark, sf)
    by_location = R.reading_count_by_location(spark, sf)
    readings = readings_decode(spark, sf).count()
    assert by_station.agg(F.sum("count")).first()[0] == by_location.agg(F.sum("count")).first()[0] == readings
    alerts_by_station = R.alert_count_by_station(spark, sf)
    alerts_by_type = R.alert_count_by_type(spark, sf)
    assert alerts_by_station.agg(F.sum("count")).first()[0] == alerts_by_type.agg(F.sum("count")).first()[0]
    red_min = R.red_min_temp_by_station(spark, sf)
    red_overall = R.red_min_temp_overall(spark, sf).first()
    assert red_overall.minTemp == red_min.agg(F.min("minTemperature")).first()[0]
    ranges = {r.station: (r.minTemp, r.maxTemp) for r in R.temp_range_by_station(spark, sf).collect()}
    for station, avg in _d(R.avg_temp_by_station(spark, sf), "station", "averageTemp").items():
        lo, hi = ranges[station]
        assert lo - 1e-9 <= avg <= hi + 1e-9 or lo == 1000.0 or hi == -1000.0


def test_results_do_not_depend_on_partitioning(spark, sf):
    from weathervane.sources.records import ALERTS_TOPIC, READINGS_TOPIC, read_topic
    from weathervane.operators.decode import decode_alerts

    raw_r = read_topic(spark, sf, READINGS_TOPIC)
    raw_a = read_topic(spark, sf, ALERTS_TOPIC)
    base = sorted(map(tuple, R.all_report_rows(decode_readings(raw_r), decode_alerts(raw_a), R.DEFAULT_AS_OF).collect()))
    shuffled = sorted(
        map(
            tuple,
            R.all_report_rows(
                decode_readings(raw_r.repartition(13)), decode_alerts(raw_a.repartition(3)), R.DEFAULT_AS_OF
            ).collect(),
        )
    )
    assert same_rows(base, shuffled)  # sums of floats depend on their order in the last digits


def test_encoded_records_parse_back_to_the_reports(spark, sf):
    encoded = [(r.report, r.key, r.value) for r in R.report_results_encode(spark, sf).collect()]
    rows = R.weather_reports_all(spark, sf).collect()
    group_field = {n: g for n, (g, _) in R.REPORTS.items()}
    seen = 0
    for r in rows:
        candidates = [json.loads(v) for n, k, v in encoded if n == r.report and k == r.group_value]
        match = [c for c in candidates if r.metric in c]
        assert len(match) == 1, r
        value = match[0][r.metric]
        if r.metric == "count":
            assert isinstance(value, int) and value == r.value
        else:
            assert isinstance(value, str) and float(value) == pytest.approx(r.value, rel=1e-9)
        if r.report != 9:
            assert match[0][group_field[r.report]] == r.group_value
        else:
            assert set(match[0]) == {"minTemp"}
        seen += 1
    assert seen == len(encoded) > 0


def test_decoded_topic_written_once_reads_back_as_table_and_quarantine(spark, sf, scratch):
    from weathervane.plans.records import bad_reading_records, write_decoded_topic
    from weathervane.streaming.ingest import quarantine_table, typed_table

    write_decoded_topic(spark, sf, "standard_weather", f"{scratch}/readings")
    typed = typed_table(spark, f"{scratch}/readings", "readings")
    bad = quarantine_table(spark, f"{scratch}/readings", "readings")
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(map(tuple, readings_decode(spark, sf).collect()), key=repr)
    assert sorted(map(tuple, bad.collect()), key=repr) == sorted(map(tuple, bad_reading_records(spark, sf).collect()), key=repr)


def test_jobs_write_their_results(spark, sf):
    from weathervane.plans import records, reports, stations
    from weathervane.sources.workspace import shared_dir

    for job in (reports.avg_temp_by_station, records.bad_alert_records, stations.station_feed_fanout):
        files = job(spark, sf).inputFiles()
        assert files and all(shared_dir(spark).removeprefix("file:") in f for f in files)
