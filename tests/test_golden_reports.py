"""The eleven reports on a small hand-checked fixture.

Nine readings and seven alerts pin the band edges, the exact type match, the
two-hour recency cut-off, pairs counted once per alert, and stations that share
a name under different ids. Expected values were worked out by hand. The
stations, places and values are made up for the test.
"""

import pytest

from tests.conftest import raw
from weathervane.operators.decode import decode_alerts, decode_readings
from weathervane.plans import reports as R

AS_OF = "2024-01-01T12:05:00"


def reading(station, location, temperature):
    return '{"station":"%s","location":"%s","temperature":"%s"}' % (station, location, temperature)


def alert(station, location, type_, date):
    return '{"station":"%s","location":"%s","type":"%s","date":"%s"}' % (station, location, type_, date)


READINGS = [
    ("1", reading("alpha", "north", "10.0"), 0),
    ("1", reading("alpha", "north", "20,5"), 10),
    ("1", reading("alpha", "north", "-5.0"), 31),
    ("2", reading("bravo", "north", "36.6"), 0),
    ("2", reading("bravo", "north", "-7,5"), 100),
    ("3", reading("charlie", "south", "-9.9"), 50),
    ("3", reading("charlie", "south", "45.3"), 200),
    ("4", reading("alpha", "south", "1.0"), 0),
    ("5", reading("delta", "east", "21.3"), 0),
]

ALERTS = [
    ("1", alert("alpha", "north", "red", "2024-01-01T12:00"), 0),
    ("1", alert("alpha", "north", "red", "2024-01-01T12:00:20.123"), 20),
    ("2", alert("bravo", "north", "green", "2024-01-01T12:00"), 0),
    ("2", alert("bravo", "north", "red", "2024-01-01T10:05"), 100),
    ("3", alert("charlie", "south", "RED", "2024-01-01T12:00:50"), 50),
    ("3", alert("charlie", "south", "red", "2024-01-01T10:35:00.123456789"), 200),
    ("6", alert("echo", "east", "red", "2024-01-01T12:00"), 0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return decode_readings(raw(spark, READINGS)), decode_alerts(raw(spark, ALERTS))


def rows(df, digits=6):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_counts(inputs):
    readings, alerts = inputs
    assert rows(R.count_readings_by(readings, "station")) == [("alpha", 4), ("bravo", 2), ("charlie", 2), ("delta", 1)]
    assert rows(R.count_readings_by(readings, "location")) == [("east", 1), ("north", 5), ("south", 3)]
    assert rows(R.count_alerts_by(alerts, "station")) == [("alpha", 2), ("bravo", 2), ("charlie", 2), ("echo", 1)]
    assert rows(R.count_alerts_by(alerts, "type")) == [("RED", 1), ("green", 1), ("red", 5)]


def test_ranges_and_means(inputs):
    readings, _ = inputs
    from weathervane.operators.aggregates import mean_by, temp_range_by

    assert rows(temp_range_by(readings, "station")) == [
        ("alpha", -5.0, 20.5), ("bravo", -7.5, 36.6), ("charlie", -9.9, 45.3), ("delta", 21.3, 21.3),
    ]
    assert rows(temp_range_by(readings, "location", fahrenheit=True), 2) == [
        ("east", 70.34, 70.34), ("north", 18.5, 97.88), ("south", 14.18, 113.54),
    ]
    assert rows(mean_by(readings, "station")) == [
        ("alpha", 6.625), ("bravo", 14.55), ("charlie", 17.7), ("delta", 21.3),
    ]


def test_joined_reports(inputs):
    readings, alerts = inputs
    assert rows(R.red_min_by_station(readings, alerts)) == [("alpha", 10.0), ("bravo", -7.5), ("charlie", 45.3)]
    assert rows(R.recent_max_by_location(readings, alerts, AS_OF)) == [("north", 36.6), ("south", 45.3)]
    assert rows(R.red_min_overall(readings, alerts)) == [("red", -7.5)]
    # 17.0, not 15.25: the reading near two recent red alerts counts twice.
    assert rows(R.recent_red_mean_by_station(readings, alerts, AS_OF)) == [("alpha", 17.0), ("charlie", 45.3)]


def test_pairs(inputs):
    readings, alerts = inputs
    pairs = R.alert_reading_pairs_of(readings, alerts, AS_OF)
    got = sorted((r.alert_log_offset, r.reading_log_offset) for r in pairs.collect())
    # a1-r1, a1-r2, a2-r2, a3-r4, a4-r5, a5-r6, a6-r7
    assert got == [(0, 0), (0, 1), (1, 1), (2, 3), (3, 4), (4, 5), (5, 6)]
    by_alert = {r.alert_log_offset: (r.is_red, r.is_recent) for r in pairs.collect()}
    assert by_alert[3] == (True, False)  # dated exactly at the cut-off
    assert by_alert[4] == (False, True)  # RED is not red
    assert by_alert[5] == (True, True)  # 90 minutes old


def test_all_reports_agree_with_single_reports(inputs):
    readings, alerts = inputs
    all_rows = {(r.report, r.group_value, r.metric): r.value for r in R.all_report_rows(readings, alerts, AS_OF).collect()}
    assert all_rows[(11, "alpha", "averageTemp")] == pytest.approx(17.0)
    assert all_rows[(9, "red", "minTemp")] == pytest.approx(-7.5)
    assert all_rows[(3, "delta", "minTemp")] == pytest.approx(21.3)
    assert all_rows[(4, "south", "maxTemperature")] == pytest.approx(113.54)
    assert len([k for k in all_rows if k[0] == 8]) == 2


def test_no_red_alerts_give_empty_joined_reports(spark, inputs):
    readings, _ = inputs
    green = decode_alerts(raw(spark, [("1", alert("alpha", "north", "green", "2024-01-01T12:00"), 0)]))
    assert R.red_min_overall(readings, green).count() == 0
    assert R.red_min_by_station(readings, green).count() == 0
    assert R.recent_red_mean_by_station(readings, green, AS_OF).count() == 0


def test_seeds_bound_the_range(spark):
    readings = decode_readings(raw(spark, [("9", reading("hot", "x", "1500.0"), 0)]))
    from weathervane.operators.aggregates import temp_range_by

    assert rows(temp_range_by(readings, "station")) == [("hot", 1000.0, 1500.0)]


def test_repeats_and_null_keys_count(spark):
    recs = [("1", reading("a", "x", "1.0"), 0), ("1", reading("a", "x", "1.0"), 0), (None, reading("a", "x", "3.0"), 5)]
    readings = decode_readings(raw(spark, recs))
    assert rows(R.count_readings_by(readings, "station")) == [("a", 3)]
    alerts = decode_alerts(raw(spark, [(None, alert("a", "x", "red", "2024-01-01T12:00"), 5)]))
    # A null key never joins.
    assert R.red_min_by_station(readings, alerts).count() == 0


def test_freak_value_keeps_its_mean(spark):
    # A made-up glitch far beyond any sensor range: valid by the decoding rules.
    huge = "12345678901234567890"
    readings = decode_readings(raw(spark, [("1", reading("a", "x", "1.0"), 0), ("1", reading("a", "x", huge), 1)]))
    alerts = decode_alerts(raw(spark, [(None, alert("a", "x", "red", "2024-01-01T12:00"), 0)]))
    from weathervane.operators.aggregates import mean_by

    want = (1.0 + float(huge)) / 2
    assert rows(mean_by(readings, "station"))[0][1] == pytest.approx(want)
    all_rows = {(r.report, r.group_value, r.metric): r.value for r in R.all_report_rows(readings, alerts, AS_OF).collect()}
    assert all_rows[(10, "a", "averageTemp")] == pytest.approx(want)
    from weathervane.plans.changelogs import station_running_stats_of

    last = max(station_running_stats_of(readings).collect(), key=lambda r: r.running_count)
    assert last.running_avg_temp == pytest.approx(want)


def test_mean_is_not_rounded(spark):
    from weathervane.operators.aggregates import mean_by

    readings = decode_readings(raw(spark, [("1", reading("a", "x", "20.12345"), 0)]))
    assert rows(mean_by(readings, "station")) == [("a", 20.12345)]
