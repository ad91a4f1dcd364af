"""Incidents, sensor bias and forecasts against plain loops over made-up records."""

import math
import random
from collections import defaultdict
from datetime import timedelta, timezone
from statistics import mean, median

import pytest

from tests.conftest import T0, raw
from tests.test_golden_reports import alert, reading
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans.sensors import alert_incidents, forecast_errors, hourly_forecast, sensor_bias

HOUR = 3600


@pytest.fixture(scope="module")
def records(spark):
    """Four days; stations 1 to 4 differ in level, share the course of a day, and one has a glitch."""
    rng = random.Random(9)
    readings = []
    for _ in range(1500):
        t, key = rng.randint(0, 96 * HOUR), rng.randint(1, 4)
        warm = 8 * math.sin(t // HOUR * math.pi / 12)
        readings.append((str(key), reading(f"s{key}", "x" if key < 4 else "y", round(10 + 3 * key + warm + rng.random(), 1)), t))
    readings += [("1", reading("s1", "x", 999.9), 500), (None, reading("s9", "x", 1), 9), ("7", reading("s7", "y", 5), 60)]
    times = [0, 7200, 7200, 14401, 40000, 47201, 90000]
    alerts = [("1", alert("s1", "x", "red", "2024-01-01T12:00"), t) for t in times] + [("8", alert("s8", "x", "red", "2024-01-01T12:00"), 5)]
    alerts += [("1", alert("s1", "x", "green", "2024-01-01T12:00"), 30000), (None, alert("s1", "x", "red", "2024-01-01T12:00"), 1)]
    return decode_readings(raw(spark, readings)), decode_alerts(raw(spark, alerts))


def test_incidents(records):
    rows = [(r.station_id, r.ts, r.temperature) for r in records[0].collect()]
    at = lambda s: T0 + timedelta(seconds=s)
    want = []
    for key, first, last, n in (("1", 0, 7200, 3), ("1", 14401, 14401, 1), ("1", 40000, 40000, 1), ("1", 47201, 47201, 1), ("1", 90000, 90000, 1), ("8", 5, 5, 1)):
        near = [t for k, ts, t in rows if k == key and at(first - 10) <= ts.astimezone(timezone.utc) <= at(last + 10)]
        want.append((key, at(first), at(last), n, min(near, default=None), max(near, default=None)))
    got = alert_incidents(records[1], records[0]).collect()
    assert sorted((r[0], *(t.astimezone(timezone.utc) for t in r[1:3]), *r[3:]) for r in got) == want


def test_bias(records):
    hours = defaultdict(list)
    for r in records[0].where("station_id is not null").collect():
        hours[r.location, int(r.ts.timestamp()) // HOUR, r.station_id].append(r.temperature)
    differences = defaultdict(list)
    for (place, hour, key), values in hours.items():
        others = [mean(v) for (p, h, k), v in hours.items() if (p, h) == (place, hour) and k != key]
        if others:
            differences[key, place].append(mean(values) - mean(others))
    got = {(r.station_id, r.location): (r.hours, r.bias) for r in sensor_bias(records[0]).collect()}
    assert set(got) == set(differences) and len(got) >= 3
    for k, v in differences.items():
        assert got[k] == (len(v), pytest.approx(median(v)))


def test_forecast_follows_the_course_of_the_day(records):
    as_of = "2024-01-04T12:00:00"
    forecast = hourly_forecast(records[0], as_of)
    rows = forecast.collect()
    assert len(rows) == 24 * 5 and len({(r.station_id, r.hour) for r in rows}) == len(rows)
    assert all(r.temperature is not None and abs(r.temperature) < 60 for r in rows)
    ours, plain = forecast_errors(forecast, records[0], as_of)
    assert ours < 1 < plain
    assert hourly_forecast(records[0].limit(0), as_of).count() == 0
