"""Reports per day from several loads, and reports as they stood at each hour."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw
from tests.test_golden_reports import alert, reading
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans.daily import DailyReports
from weathervane.plans.hourly import recent_reports_at_hours
from weathervane.plans.reports import alert_reading_pairs_of, all_report_rows

AS_OF = "2024-01-04T00:00:00"
MIDNIGHT = 12 * 3600  # seconds from the topics' first moment


@pytest.fixture(scope="module")
def topics(spark):
    """Three made-up days, with bursts around each midnight and some late records."""
    rng = random.Random(4)
    around = lambda: rng.choice([MIDNIGHT, MIDNIGHT + 86400, MIDNIGHT + 2 * 86400 - 7200, 40000]) + rng.randint(-12, 12)
    readings = [(str(rng.randint(1, 3)), reading(f"s{rng.randint(1, 2)}", rng.choice("xy"), rng.randint(-9, 40)), around()) for _ in range(160)]
    date = lambda t: (datetime(2024, 1, 1, 12) + timedelta(seconds=t + rng.choice([0, 2, -9000, 7000]))).isoformat()
    alerts = [(str(rng.randint(1, 3)), alert("s1", "x", rng.choice(["red", "green"]), date(t)), t) for t in (around() for _ in range(60))]
    return raw(spark, readings), raw(spark, alerts)


def values(df, *more):
    return {tuple(r[c] for c in (*more, "report", "group_value", "metric")): r["value"] for r in df.collect()}


def test_days_follow_from_the_days_alone_however_records_are_loaded(spark, topics, scratch):
    readings, alerts = decode_readings(topics[0]), decode_alerts(topics[1])
    want = {}
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        own = readings.where(F.to_date("ts") == day)
        rows = all_report_rows(own, alerts, AS_OF).where("report not in (5, 6)")
        rows = rows.union(all_report_rows(own, alerts.where(F.to_date("ts") == day), AS_OF).where("report in (5, 6)"))
        want |= {(day, *k): v for k, v in values(rows).items()}
    assert len({k[0] for k in want}) == 3

    loads = [(0, 50), (50, 51), (50, 120), (120, 1000)]
    reports = DailyReports(spark, f"{scratch}/daily", AS_OF)
    for low, high in loads:
        part = [t.where(F.col("log_offset").between(low, high - 1)) for t in topics]
        assert reports.add(*part)
        assert reports.add(*part) == []
    got = {(str(k[0]), *k[1:]): v for k, v in values(reports.by_day(), "day").items()}
    assert got == pytest.approx(want)
    assert values(reports.over_all_days()) == pytest.approx(values(all_report_rows(readings, alerts, AS_OF)))


def test_a_load_touches_only_its_days(spark, scratch):
    reports = DailyReports(spark, f"{scratch}/daily", AS_OF)
    assert reports.by_day().count() == reports.over_all_days().count() == 0
    readings = raw(spark, [("1", reading("a", "x", 5), MIDNIGHT - 3), ("1", reading("a", "x", 7), 0)])
    assert [str(d) for d in reports.add(readings, raw(spark, [("9", alert("a", "x", "red", AS_OF), 0)]))] == ["2024-01-01"]
    later = raw(spark, [("1", alert("a", "x", "red", AS_OF), MIDNIGHT + 2)]).withColumn("log_offset", F.lit(5).cast("long"))
    assert [str(d) for d in reports.add(readings.limit(0), later)] == ["2024-01-01", "2024-01-02"]
    got = values(reports.by_day().where("report in (5, 7)"), "day")
    assert {(str(k[0]), *k[1:]): v for k, v in got.items()} == {
        ("2024-01-01", 5, "a", "count"): 1, ("2024-01-02", 5, "a", "count"): 1, ("2024-01-01", 7, "a", "minTemperature"): 5,
    }


def test_hours_match_a_count_at_each_moment(spark, topics):
    readings, alerts = decode_readings(topics[0]), decode_alerts(topics[1])
    pairs, want = alert_reading_pairs_of(readings, alerts, AS_OF).collect(), defaultdict(list)
    moment = datetime(2024, 1, 1, 11, tzinfo=timezone.utc)
    while moment <= datetime(2024, 1, 4, tzinfo=timezone.utc):
        for p in pairs:
            happened = max(p.alert_ts, p.reading_ts).astimezone(timezone.utc) <= moment
            if happened and p.alert_date.replace(tzinfo=timezone.utc) > moment - timedelta(hours=2):
                want[moment, 8, p.location].append(p.temperature)
                if p.type == "red":
                    want[moment, 11, p.station].append(p.temperature)
        moment += timedelta(hours=1)
    got = {(r.moment.astimezone(timezone.utc), r.report, r.group_value): r.value for r in recent_reports_at_hours(readings, alerts, AS_OF).collect()}
    assert want and got == pytest.approx({k: max(v) if k[1] == 8 else sum(v) / len(v) for k, v in want.items()})
