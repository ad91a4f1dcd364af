"""Streams against batch: the last update per key equals the batch report,
across micro-batches, stops and restarts, and replays."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw
from tests.test_golden_reports import ALERTS, AS_OF, READINGS
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans.reports import all_report_rows
from weathervane.sources.records import read_records, write_records
from weathervane.streaming.fanout import fanout_table, start_fanout_streams
from weathervane.streaming.ingest import quarantine_table, start_ingest, typed_table
from weathervane.streaming.results import ResultsTable
from weathervane.streaming.runner import replay_reports, resume_reports


def _append(spark, folder, rows, offset0=0):
    df = raw(spark, rows).withColumn("log_offset", F.col("log_offset") + F.lit(offset0))
    write_records(df.coalesce(1), folder)


def _streams(spark, root):
    return (
        read_records(spark, f"{root}/topics/readings", streaming=True, max_files_per_trigger=1),
        read_records(spark, f"{root}/topics/alerts", streaming=True, max_files_per_trigger=1),
    )


def _as_dict(df):
    return {(r.report, r.group_value, r.metric): round(r.value, 9) for r in df.collect()}


@pytest.fixture(scope="module")
def batch_answer(spark):
    return _as_dict(all_report_rows(decode_readings(raw(spark, READINGS)), decode_alerts(raw(spark, ALERTS)), AS_OF))


def test_stream_in_time_order_equals_batch(spark, scratch, batch_answer):
    # Feed the rows in record-time order, a few per file, one file per micro-batch.
    readings = sorted(READINGS, key=lambda r: r[2])
    alerts = sorted(ALERTS, key=lambda r: r[2])
    for i in range(0, 9, 3):
        _append(spark, f"{scratch}/topics/readings", readings[i:i + 3], i)
    for i in range(0, 7, 3):
        _append(spark, f"{scratch}/topics/alerts", alerts[i:i + 3], i)
    got = _as_dict(resume_reports(spark, *_streams(spark, scratch), f"{scratch}/deployment", AS_OF))
    assert got == batch_answer


def test_restart_keeps_join_state_and_counts_once(spark, scratch, batch_answer):
    first = [r for r in READINGS if r[2] < 15], [a for a in ALERTS if a[2] < 15]
    rest = [r for r in READINGS if r[2] >= 15], [a for a in ALERTS if a[2] >= 15]
    _append(spark, f"{scratch}/topics/readings", first[0])
    _append(spark, f"{scratch}/topics/alerts", first[1])
    mid = _as_dict(resume_reports(spark, *_streams(spark, scratch), f"{scratch}/deployment", AS_OF))
    # Before a2 arrives, alpha's mean over recent red pairs is (10.0 + 20.5) / 2.
    assert mid[(11, "alpha", "averageTemp")] == 15.25
    _append(spark, f"{scratch}/topics/readings", rest[0], 100)
    _append(spark, f"{scratch}/topics/alerts", rest[1], 100)
    got = _as_dict(resume_reports(spark, *_streams(spark, scratch), f"{scratch}/deployment", AS_OF))
    assert got == batch_answer
    # A restart with nothing new changes nothing.
    again = _as_dict(resume_reports(spark, *_streams(spark, scratch), f"{scratch}/deployment", AS_OF))
    assert again == batch_answer


def test_replay_replaces_results(spark, scratch, batch_answer):
    _append(spark, f"{scratch}/topics/readings", READINGS)
    _append(spark, f"{scratch}/topics/alerts", ALERTS)
    root = f"{scratch}/deployment"
    first = _as_dict(resume_reports(spark, *_streams(spark, scratch), root, AS_OF, (1, 5)))
    r1 = _as_dict(replay_reports(spark, *_streams(spark, scratch), root, AS_OF, (1, 5)))
    r2 = _as_dict(replay_reports(spark, *_streams(spark, scratch), root, AS_OF, (1, 5)))
    assert first == r1 == r2
    assert r1 == {k: v for k, v in batch_answer.items() if k[0] in (1, 5)}


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    folder = f"{scratch}/topics/readings"
    # Made-up records, one of them broken, for the quarantine.
    recs = READINGS + [("9", "{oops", 5)]
    _append(spark, folder, recs[:4])
    for part in (recs[4:7], recs[7:]):
        q = start_ingest(read_records(spark, folder, streaming=True), "readings", f"{scratch}/t", f"{scratch}/ck")
        q.awaitTermination()
        _append(spark, folder, part, 100 + len(part))
    q = start_ingest(read_records(spark, folder, streaming=True), "readings", f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    assert typed_table(spark, f"{scratch}/t", "readings").count() == len(READINGS)
    bad = quarantine_table(spark, f"{scratch}/t", "readings").collect()
    assert [(r.value, r.reason) for r in bad] == [("{oops", "malformed_json")]


def test_results_merge_is_idempotent(spark, scratch):
    table = ResultsTable(f"{scratch}/results")
    table.start_run(spark, "r")
    b0 = spark.createDataFrame([(1, "a", "count", 1.0), (1, "b", "count", 1.0)], "report int, group_value string, metric string, value double")
    b1 = spark.createDataFrame([(1, "a", "count", 2.0)], "report int, group_value string, metric string, value double")
    table.merge_batch(b0, "r", 0)
    table.merge_batch(b1, "r", 1)
    table.merge_batch(b1, "r", 1)
    table.merge_batch(b0, "r", 0)
    assert sorted(tuple(r) for r in table.latest(spark).collect()) == [(1, "a", "count", 2.0), (1, "b", "count", 1.0)]


def test_fanout_stream_restart_adds_no_duplicates(spark, scratch):
    folder = f"{scratch}/topics/feed"
    feed = [('{"id":1}', '{"payload":{"id":%d,"name":"s%d","location":"x"}}' % (i, i), i) for i in range(6)]
    _append(spark, folder, feed[:3])
    for q in start_fanout_streams(read_records(spark, folder, streaming=True), f"{scratch}/out", f"{scratch}/ck"):
        q.awaitTermination()
    _append(spark, folder, feed[3:], 3)
    for q in start_fanout_streams(read_records(spark, folder, streaming=True), f"{scratch}/out", f"{scratch}/ck"):
        q.awaitTermination()
    out = fanout_table(spark, f"{scratch}/out")
    assert out.count() == 12
    assert out.groupBy("kind").count().collect() and out.select("log_offset", "kind").distinct().count() == 12


def test_join_keeps_rows_within_lateness_and_drops_older(spark, scratch):
    from weathervane.streaming.runner import open_deployment, run_report_streams

    def reading_at(sec, t):
        return ("1", '{"station":"alpha","location":"north","temperature":"%s"}' % t, sec)

    alert_at = ("1", '{"station":"alpha","location":"north","type":"red","date":"2024-01-01T12:00"}', 100)
    # First micro-batch: an alert and a reading at 100 s, then readings far ahead to move the watermark.
    _append(spark, f"{scratch}/topics/readings", [reading_at(100, "1.0"), reading_at(400, "2.0")])
    _append(spark, f"{scratch}/topics/alerts", [alert_at, ("9", alert_at[1], 400)])
    root = f"{scratch}/deployment"
    dep = open_deployment(spark, root)
    run_report_streams(spark, *_streams(spark, scratch), dep, AS_OF, (7,))
    # Later batch: a reading 5 s from the alert (far behind the watermark of 379 s) and one
    # near the second alert's station key that arrives within the allowance.
    _append(spark, f"{scratch}/topics/readings", [reading_at(95, "-3.0"), ("9", READINGS[0][1], 390)], 10)
    _append(spark, f"{scratch}/topics/alerts", [("9", alert_at[1], 399)], 10)
    run_report_streams(spark, *_streams(spark, scratch), dep, AS_OF, (7,))
    got = _as_dict(dep.results.latest(spark))
    # The late -3.0 reading is behind the watermark and never joins; the alpha
    # minimum stays 1.0, and the on-time reading of key 9 joins two alerts.
    assert got[(7, "alpha", "minTemperature")] == 1.0
    pairs = spark.read.parquet(dep.pairs)
    assert pairs.where("station_id = '9'").count() == 2


def test_compaction_keeps_latest_values(spark, scratch):
    table = ResultsTable(f"{scratch}/results")
    table.start_run(spark, "r")
    schema = "report int, group_value string, metric string, value double"
    table.merge_batch(spark.createDataFrame([(1, "a", "count", 1.0), (1, "b", "count", 5.0)], schema), "r", 0)
    table.merge_batch(spark.createDataFrame([(1, "a", "count", 2.0)], schema), "r", 1)
    assert table.compact(spark) == {1: 1}
    table.merge_batch(spark.createDataFrame([(1, "a", "count", 3.0)], schema), "r", 2)
    assert sorted(tuple(r) for r in table.latest(spark).collect()) == [(1, "a", "count", 3.0), (1, "b", "count", 5.0)]
    # Another report, whose batches are numbered on their own, keeps its updates.
    table.merge_batch(spark.createDataFrame([(7, "a", "minTemperature", 4.0)], schema), "r", 0)
    assert table.values(spark, "r", 7).count() == 1 and table.values(spark, "r", 1, before=1).count() == 2
    assert table.compact(spark) == {1: 2, 7: 0}
    assert sorted(tuple(r) for r in table.latest(spark).collect()) == [
        (1, "a", "count", 3.0), (1, "b", "count", 5.0), (7, "a", "minTemperature", 4.0)
    ]


def test_archived_topic_streams_from_a_file_and_from_a_folder(spark, scratch):
    import shutil

    from weathervane.plans import streams

    folder = f"{scratch}/folder"
    for topic, rows in (("standard_weather", READINGS), ("weather_alerts", ALERTS)):
        raw(spark, rows).repartition(3).write.parquet(f"{folder}/{topic}.parquet")
        raw(spark, rows).coalesce(1).write.parquet(f"{scratch}/one/{topic}")
        part = next(p for p in os.listdir(f"{scratch}/one/{topic}") if p.startswith("part-"))
        os.makedirs(f"{scratch}/file", exist_ok=True)
        shutil.copy(f"{scratch}/one/{topic}/{part}", f"{scratch}/file/{topic}.parquet")
    got = [sorted(map(tuple, streams.alert_count_by_type_stream(spark, f"{scratch}/{kind}").collect()), key=str) for kind in ("file", "folder")]
    assert got[0] == got[1] and got[0]


def test_results_are_empty_before_the_first_update(spark, scratch):
    results = ResultsTable(f"{scratch}/results")
    assert results.updates(spark, "none").count() == 0
