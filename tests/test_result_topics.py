"""Report updates sent to result topics: only changes, each once."""

import json

import pytest

from tests.test_golden_reports import ALERTS, AS_OF, READINGS
from tests.test_streaming import _append, _streams
from weathervane.plans.reports import REPORTS
from weathervane.streaming.reports import last_records, publish_changes
from weathervane.streaming.runner import open_deployment, run_report_streams


def test_last_record_per_key_equals_the_results(spark, scratch):
    root, half = f"{scratch}/deployment", len(READINGS) // 2
    for readings, alerts, offset in ((READINGS[:half], ALERTS[:3], 0), (READINGS[half:], ALERTS[3:], 50)):
        _append(spark, f"{scratch}/topics/readings", readings, offset)
        _append(spark, f"{scratch}/topics/alerts", alerts, offset)
        deployment = open_deployment(spark, root, publish=True)  # starts again from the checkpoints
        run_report_streams(spark, *_streams(spark, scratch), deployment, AS_OF, (1, 3, 5, 9))
    results, run = deployment.results, deployment.run
    sent = {}
    for r in last_records(spark, results, run).collect():
        fields = json.loads(r.value)
        assert fields.get(REPORTS[r.report][0], "red") == r.key and (r.report != 9 or len(fields) == 1)
        assert isinstance(fields[r.field], int if r.field == "count" else str)
        sent[r.report, r.key, r.field] = float(fields[r.field])
    assert sent == pytest.approx({(r.report, r.group_value, r.metric): r.value for r in results.latest(spark).collect()})

    topic = spark.read.parquet(f"{results.topics}/run={run}")
    values = topic.groupBy("report", "key", "field", "value").count().where("count > 1")
    assert values.count() == 0  # counts only grow and ranges only widen here, so no value is sent twice
    before = topic.count()
    publish_changes(spark, results, 1, run, 0)  # as a retry after a lost executor would
    assert spark.read.parquet(f"{results.topics}/run={run}").count() == before
