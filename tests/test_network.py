"""Jobs on the station network against reference SQL and small cases."""

import os

import pytest

from tests.conftest import duck, normalized, raw, same_rows
from weathervane.operators.decode import decode_readings
from weathervane.plans import network

JOBS = [
    (network.topics_without_redeliveries, network.TOPICS_WITHOUT_REDELIVERIES_SQL),
    (network.station_outages, network.STATION_OUTAGES_SQL),
    (network.reading_spikes, network.READING_SPIKES_SQL),
    (network.readings_with_station_history, network.READINGS_WITH_STATION_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    source_dir = os.path.join(data_dir, scale)
    got = normalized(job(spark, source_dir).collect())
    want = normalized(duck(source_dir).execute(sql).fetchall())
    assert same_rows(got, want)


def test_spikes_are_judged_across_blocks_of_time(spark):
    values = [(0, 10), (3600, 45), (3600, 12), (9000, 11), (9001, -30), (20000, 12), (20001, 60)]
    rows = [("7", f'{{"station":"a","location":"b","temperature":"{t}"}}', at) for at, t in values]
    marked = network.with_spikes(decode_readings(raw(spark, rows)), 20.0)
    assert sorted(r.temperature for r in marked.where("spike").collect()) == [-30.0, 45.0]
    assert marked.count() == len(rows)


def test_clean_topics_hold_each_record_once(spark):
    records = raw(spark, [("1", "x", 0), ("1", "x", 0), (None, None, 0), (None, None, 0), ("1", "x", 1)])
    once = network.distinct_records(records)
    assert sorted((r.log_offset, r.deliveries) for r in once.collect()) == [(0, 2), (2, 2), (4, 1)]
    again = network.distinct_records(once.drop("deliveries"))
    assert again.drop("deliveries").exceptAll(once.drop("deliveries")).isEmpty()


def test_spikes_decode_each_reading_once(spark, scratch, monkeypatch):
    raw(spark, [("7", '{"station":"a","location":"b","temperature":"1"}', 0)]).write.parquet(f"{scratch}/standard_weather.parquet")
    compared, judge = [], network.with_spikes
    monkeypatch.setattr(network, "with_spikes", lambda readings, jump: compared.append(readings) or judge(readings, jump))
    assert network.reading_spikes(spark, scratch).count() == 0
    assert "parseJson" not in compared[0]._jdf.queryExecution().optimizedPlan().toString()


def test_records_are_not_sorted_before_they_are_dealt_out(spark):
    once = network.distinct_records(raw(spark, [("1", "x", 0), ("1", "x", 0)]))
    below = once._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert len(below) == 2 and "Sort" in below[0] and "Sort" not in below[1]
