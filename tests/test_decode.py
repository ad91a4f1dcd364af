"""Decoding rules on hand-made odd records: every record lands in exactly one
of the typed table and the quarantine, with the first rule it breaks."""

import pytest
from pyspark.errors import PySparkException

from tests.conftest import raw
from weathervane.operators.decode import (
    bad_alerts,
    bad_readings,
    bad_station_feed,
    classify_alerts,
    classify_readings,
    classify_station_feed,
    decode_alerts,
    decode_readings,
    decode_station_feed,
)

# Made-up reading records, valid and broken, with the expected outcome.
READING_CASES = [
    ('{"station":"a","location":"x","temperature":"20,5"}', 20.5),
    ('{"station":"a","location":"x","temperature":"20.5"}', 20.5),
    ('{"station":"a","location":"x","temperature":20.5}', 20.5),
    ('{"station":"a","location":"x","temperature":" 14.4"}', 14.4),
    ('{"station":"a","location":"x","temperature":"-7,5","unit":"C","sensor":"s1"}', -7.5),
    ('{"station":"a","location":"x","temperature":"1500.0"}', 1500.0),
    ('{"station":"a","location":"x","temperature":17}', 17.0),
    (None, "null_value"),
    ("{oops", "malformed_json"),
    ("", "malformed_json"),
    ("[1,2]", "malformed_json"),
    ('{"station":"a","location":"x","temperature":"1.0"} trailing', "malformed_json"),
    ('{"station":"a","location":"x","temperature":"1.0"}}', "malformed_json"),
    ('{"station":"a","location":"x","temperature":"1.0"}{"station":"b"}', "malformed_json"),
    ('{"station":"a","location":"x","temperature":"1.0"},0', "malformed_json"),
    ('{"station":"a","station":"b","location":"x","temperature":"1.0"}', "malformed_json"),
    ('"text"', "malformed_json"),
    ('{"location":"x","temperature":"1.0"}', "missing_field"),
    ('{"station":null,"location":"x","temperature":"1.0"}', "missing_field"),
    ('{"station":17,"location":"x","temperature":"1.0"}', "missing_field"),
    ('{"station":"a","location":"x","temperature":null}', "missing_field"),
    ('{"station":"a","location":"x","temperature":true}', "missing_field"),
    ('{"station":"a","location":"x","temperature":"NaN"}', "bad_temperature"),
    ('{"station":"a","location":"x","temperature":"Infinity"}', "bad_temperature"),
    ('{"station":"a","location":"x","temperature":""}', "bad_temperature"),
    ('{"station":"a","location":"x","temperature":"1,234.5"}', "bad_temperature"),
    ('{"station":"a","location":"x","temperature":"n/a"}', "bad_temperature"),
    ('{"station":"a","location":"x","temperature":"-"}', "bad_temperature"),
]


def test_reading_rules(spark):
    df = raw(spark, [("1", v, i) for i, (v, _) in enumerate(READING_CASES)])
    got = {r.log_offset: (r.reason, r.temperature) for r in classify_readings(df).collect()}
    for i, (_, expected) in enumerate(READING_CASES):
        reason, temperature = got[i]
        if isinstance(expected, float):
            assert reason is None and temperature == pytest.approx(expected), (i, got[i])
        else:
            assert reason == expected, (i, got[i])
    assert decode_readings(df).count() + bad_readings(df).count() == len(READING_CASES)


ALERT_CASES = [
    ('{"station":"a","location":"x","type":"red","date":"2026-03-05T12:00"}', "2026-03-05 12:00:00"),
    ('{"station":"a","location":"x","type":"red","date":"2026-03-05T12:00:20"}', "2026-03-05 12:00:20"),
    ('{"station":"a","location":"x","type":"red","date":"2026-03-05T12:00:20.123"}', "2026-03-05 12:00:20.123000"),
    ('{"station":"a","location":"x","type":"red","date":"2026-03-05T12:00:20.123456789"}', "2026-03-05 12:00:20.123456"),
    ('{"station":"a","location":"x","type":" red","date":"2026-03-05T12:00:20.9999999"}', "2026-03-05 12:00:20.999999"),
    ('{"station":"a","location":"x","type":"red","date":"x"}', "bad_date"),
    ('{"station":"a","location":"x","type":"red","date":"2026-03-05 12:00:20"}', "bad_date"),
    ('{"station":"a","location":"x","type":"red","date":"2026-03-05T12:00:20Z"}', "bad_date"),
    ('{"station":"a","location":"x","type":"red","date":"2026-02-30T12:00"}', "bad_date"),
    ('{"station":"a","location":"x","type":null,"date":"2026-03-05T12:00"}', "missing_field"),
    ('{"station":"a","type":"red"}', "missing_field"),
    ('{"station":"a","location":"x","type":"red","date":20260305}', "missing_field"),
    (None, "null_value"),
    ("{oops", "malformed_json"),
]


def test_alert_rules(spark):
    df = raw(spark, [("1", v, i) for i, (v, _) in enumerate(ALERT_CASES)])
    got = {r.log_offset: (r.reason, r.alert_date) for r in classify_alerts(df).collect()}
    for i, (_, expected) in enumerate(ALERT_CASES):
        reason, date = got[i]
        if expected.startswith("20"):
            assert reason is None and str(date) == expected, (i, got[i])
        else:
            assert reason == expected, (i, got[i])
    assert decode_alerts(df).count() + bad_alerts(df).count() == len(ALERT_CASES)


FEED_CASES = [
    ('{"schema":{"type":"struct"},"payload":{"id":17,"name":"a","location":"x"}}', ("17", "a", "x")),
    ('{"payload":{"id":"17","name":null}}', ("17", None, None)),
    ('{"payload":{"id":18,"name":"Ünïcode ","location":"y"}}', ("18", "Ünïcode ", "y")),
    (None, "null_value"),
    ("", "malformed_json"),
    ("{oops", "malformed_json"),
    ('{"schema":{}}', "missing_id"),
    ('{"payload":null}', "missing_id"),
    ('{"payload":{"name":"a"}}', "missing_id"),
    ('{"payload":{"id":null,"name":"a"}}', "missing_id"),
    ('{"payload":[1]}', "missing_id"),
]


def test_station_feed_rules(spark):
    df = raw(spark, [('{"id":1}', v, i) for i, (v, _) in enumerate(FEED_CASES)])
    got = {r.log_offset: r for r in classify_station_feed(df).collect()}
    for i, (_, expected) in enumerate(FEED_CASES):
        r = got[i]
        if isinstance(expected, tuple):
            assert r.reason is None and (r.station_id, r.station, r.location) == expected, (i, r)
        else:
            assert r.reason == expected, (i, r)
    assert decode_station_feed(df).count() + bad_station_feed(df).count() == len(FEED_CASES)


def test_fail_mode_stops_on_bad_record(spark):
    df = raw(spark, [("1", '{"station":"a","location":"x","temperature":"1.0"}', 0), ("1", "{oops", 1)])
    assert decode_readings(df, on_error="drop").count() == 1
    with pytest.raises(PySparkException):
        decode_readings(df, on_error="fail").collect()
    with pytest.raises(ValueError):
        decode_readings(df, on_error="ignore")


def test_repeated_records_are_kept(spark):
    v = '{"station":"a","location":"x","temperature":"1.0"}'
    df = raw(spark, [("1", v, 0), ("1", v, 0)])
    assert decode_readings(df).count() == 2


def test_validation_summary_fails_the_run_in_fail_mode(spark):
    from weathervane.plans.records import validation_summary

    df = raw(spark, [("1", '{"station":"a","location":"x","temperature":"1.0"}', 0), ("1", None, 1)])
    summary = validation_summary({"standard_weather": classify_readings(df)})
    assert [(r.source, r.reason, r.bad_records, r.total_records) for r in summary.collect()] == [
        ("standard_weather", "null_value", 1, 2)
    ]
    with pytest.raises(PySparkException):
        validation_summary({"standard_weather": classify_readings(df)}, on_error="fail").collect()


def test_alert_date_ends_with_its_text(spark):
    from pyspark.sql import functions as F

    from weathervane.functions.parsing import is_iso_local_date_time

    dates = spark.createDataFrame([("2026-03-05T12:00",), ("2026-03-05T12:00\n",)], "d string")
    assert [r[0] for r in dates.select(is_iso_local_date_time(F.col("d"))).collect()] == [True, False]


def test_each_step_of_a_temperature_is_taken_once(spark):
    plan = classify_readings(raw(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.temperature, StringType") == 1
    assert plan.count("as double)") == 1


def test_braces_within_and_behind_an_object(spark):
    # Made-up records with closing braces in a text, in a nested object and behind the end.
    good = ['{"station":"a}","location":"x","temperature":"1.0"}', '{"station":"a","location":"x","temperature":1,"at":{}} ']
    rows = [("1", v, i) for i, v in enumerate([*good, good[0] + "}", '{"station":"a}'])]
    assert [r.station for r in decode_readings(raw(spark, rows)).orderBy("log_offset").collect()] == ["a}", "a"]
    assert [r.reason for r in bad_readings(raw(spark, rows)).collect()] == ["malformed_json"] * 2
