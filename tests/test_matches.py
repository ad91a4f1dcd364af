"""Joined reports on streams without a pairs table."""

import os

import pytest

from tests.conftest import raw
from tests.test_golden_reports import AS_OF, alert, reading
from tests.test_streaming import _append, _as_dict, _streams
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans.reports import all_report_rows
from weathervane.streaming.runner import open_deployment, run_report_streams


def test_joined_reports_pass_on_no_pairs(spark, scratch):
    # Made-up busy station: every reading lies within the band of every alert.
    readings = [("1", reading("a", "x", n), n % 5) for n in range(40)]
    alerts = [("1", alert("a", "x", "red", "2024-01-01T12:00"), n % 5) for n in range(30)]
    deployment = open_deployment(spark, f"{scratch}/deployment")
    for k in range(2):
        _append(spark, f"{scratch}/topics/readings", readings[k::2], 100 * k)
        _append(spark, f"{scratch}/topics/alerts", alerts[k::2], 100 * k)
        run_report_streams(spark, *_streams(spark, scratch), deployment, AS_OF, (7, 11), keep_pairs=False)
    assert not os.path.exists(deployment.pairs)
    matches = spark.read.parquet(deployment.matches)
    assert matches.agg({"both_n": "sum"}).first()[0] == 40 * 30 and matches.count() <= 3
    batch = _as_dict(all_report_rows(decode_readings(raw(spark, readings)), decode_alerts(raw(spark, alerts)), AS_OF))
    assert _as_dict(deployment.results.latest(spark)) == pytest.approx({k: v for k, v in batch.items() if k[0] in (7, 11)})
