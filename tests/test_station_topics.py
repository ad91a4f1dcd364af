"""Stations on their way into the topics: log positions, changes and the whole path."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.conftest import T0
from weathervane.plans.stations import append_changes, station_changes, station_table_to_reports
from weathervane.schemas import STATIONS
from weathervane.sources.records import append_records, read_records, read_topic, table_path

NAMES = [(1, "alpha", "north"), (2, "alpha", "south"), (3, "Été ", "north"), (4, None, "north"), (5, "delta", None), (17, "echo", "east")]


def test_appends_give_positions_without_gaps_or_repeats(spark, scratch):
    rows = [(str(i % 40), f"v{i}", T0 + timedelta(seconds=i % 9)) for i in range(500)] + [(None, None, T0)] * 3
    made = spark.createDataFrame(rows, "key string, value string, ts timestamp").repartition(5)
    for _ in range(3):
        append_records(made, f"{scratch}/topic", partitions=4)
    got = read_records(spark, f"{scratch}/topic").collect()
    assert len(got) == 3 * len(rows)
    for part in range(4):
        mine = sorted((r.log_offset, r.ts) for r in got if r.log_partition == part)
        assert [o for o, _ in mine] == list(range(len(mine)))
        third = len(mine) // 3
        assert [t for _, t in mine[:third]] == sorted(t for _, t in mine[:third])
    assert all(len({r.log_partition for r in got if r.key == key}) == 1 for key in {r.key for r in got})
    append_records(made.limit(0), f"{scratch}/topic", partitions=4)
    assert read_records(spark, f"{scratch}/topic").count() == len(got)


def test_only_differences_are_published(spark, scratch):
    record = lambda i, name, location: json.dumps({"payload": {"id": i, "name": name, "location": location}})
    feed = [
        ('{"id":1}', record(1, "old", "north"), 1), ('{"id":1}', record("1", "alpha", "north"), 2),  # the same now
        ('{"id":2}', record(2, "alpha", "East"), 1),  # changed
        ('{"id":3}', record(3, "Été ", "north"), 1), ('{"id":3}', None, 5),  # deleted since: new
        ('{"id":4}', record(4, None, "north"), 1), (None, None, 9), ("{oops", None, 9),  # the same
        ('{"id":8}', record(8, "gone", "x"), 1), ('{"id":9}', record(9, "gone", "x"), 1), ('{"id":9}', None, 2),
    ]
    rows = [(k, v, T0 + timedelta(seconds=t)) for k, v, t in feed]
    append_records(spark.createDataFrame(rows, "key string, value string, ts timestamp"), table_path(scratch, "station_feed"))
    stations = spark.createDataFrame(NAMES, STATIONS)
    changes = station_changes(stations, read_topic(spark, scratch, "station_feed"))
    assert sorted(map(tuple, changes.collect())) == [
        ("17", "new", "echo", "east"), ("2", "changed", "alpha", "south"), ("3", "new", "Été ", "north"),
        ("5", "new", "delta", None), ("8", "removed", None, None),
    ]
    append_changes(changes, scratch, datetime(2030, 1, 1, tzinfo=timezone.utc))
    assert station_changes(stations, read_topic(spark, scratch, "station_feed")).count() == 0


def test_station_table_reaches_the_reports(spark, scratch):
    spark.createDataFrame(NAMES, STATIONS).write.parquet(table_path(scratch, "weather_stations"))
    rows = {r.station: r for r in station_table_to_reports(spark, scratch).collect()}
    assert {s: (r.reading_count, r.alert_count) for s, r in rows.items()} == {"alpha": (2, 2), "Été ": (1, 1), "echo": (1, 1)}
    for r in rows.values():
        assert -10 <= r.min_temp <= r.avg_temp <= r.max_temp <= 51 and 0 <= r.red_alert_count <= r.alert_count
        assert (r.red_min_temp is None) == (r.red_alert_count == 0)
        assert r.red_min_temp is None or r.min_temp <= r.red_min_temp <= r.max_temp
