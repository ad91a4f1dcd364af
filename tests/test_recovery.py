"""Lost results rebuilt from the streams' state, after which the streams go on."""

import pytest

from tests.test_golden_reports import ALERTS, AS_OF, READINGS
from tests.test_streaming import _append, _as_dict, _streams
from weathervane.streaming.recovery import rebuild_results
from weathervane.streaming.results import ResultsTable
from weathervane.streaming.runner import open_deployment, run_report_streams


def test_results_come_back_from_checkpoints(spark, scratch):
    first = [[r for r in rows if r[2] < 60] for rows in (READINGS, ALERTS)]
    rest = [[r for r in rows if r[2] >= 60] for rows in (READINGS, ALERTS)]
    deployment = open_deployment(spark, f"{scratch}/deployment")
    for n, (readings, alerts) in enumerate((first, rest)):
        _append(spark, f"{scratch}/topics/readings", readings, 100 * n)
        _append(spark, f"{scratch}/topics/alerts", alerts, 100 * n)
        run_report_streams(spark, *_streams(spark, scratch), deployment, AS_OF)
        want = _as_dict(deployment.results.latest(spark))
        for copy in "ab":
            rebuilt = _as_dict(rebuild_results(spark, deployment, ResultsTable(f"{scratch}/rebuilt-{n}{copy}")))
            assert {k[0] for k in want} == set(range(1, 12)) and rebuilt == pytest.approx(want)
