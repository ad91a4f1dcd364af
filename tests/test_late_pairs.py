"""Streams that lose late records, and the repair that brings their pairs back."""

import random

import pytest

from tests.conftest import raw
from tests.test_golden_reports import alert, reading
from weathervane.operators.lateness import late_records
from weathervane.plans.reports import alert_reading_pairs_of, all_report_rows


@pytest.fixture(scope="module")
def topics(spark):
    """Two made-up topics over ten minutes; every seventh record arrives minutes late."""
    rng = random.Random(1)
    moments = lambda n: [t - (200 if i % 7 == 6 else 0) for i, t in enumerate(sorted(rng.sample(range(600), n)))]
    readings = [(str(rng.randint(1, 3)), reading(f"s{rng.randint(1, 2)}", "x", rng.randint(-9, 40)), t) for t in moments(150)]
    kinds = ["red", "green"]
    alerts = [(str(rng.randint(1, 3)), alert("s1", "x", rng.choice(kinds), "2024-01-01T12:00"), t) for t in moments(60)]
    return raw(spark, readings), raw(spark, alerts)


def key(r):
    return r.alert_log_partition, r.alert_log_offset, r.reading_log_partition, r.reading_log_offset


def test_late_records_by_definition(topics):
    for topic in topics:
        rows = sorted((r.log_offset, r.ts.timestamp()) for r in topic.collect())
        want = {o for i, (o, t) in enumerate(rows) if any(u - t > 21 for _, u in rows[:i])}
        assert {r.log_offset for r in late_records(topic, 21, chunk_size=8).collect()} == want != set()
