"""The band operators and the chunked prefix scan against brute force on
random rows (several keys, one hot key, slot edges, negative times)."""

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from weathervane.operators.band import band_join, band_match_counts
from weathervane.operators.lateness import lateness_by_partition
from weathervane.schemas import RAW_RECORD

BASE = datetime(1969, 12, 31, 23, 59, 0, tzinfo=timezone.utc)


def _rows(seed, n, keys):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(keys)
        # Whole, half and milli seconds, so many pairs sit exactly on the band edge.
        sec = rnd.choice([rnd.randint(0, 120), rnd.randint(0, 240) / 2, rnd.randint(0, 120000) / 1000])
        out.append((key, i, BASE + timedelta(seconds=sec), float(rnd.randint(-100, 510)) / 10))
    return out


@pytest.fixture(scope="module")
def sides(spark):
    keys = ["hot"] * 6 + ["a", "b", None]
    r = spark.createDataFrame(_rows(1, 300, keys), "station_id string, log_offset long, ts timestamp, temperature double")
    a = spark.createDataFrame(_rows(2, 120, keys), "station_id string, log_offset long, ts timestamp, temperature double")
    a = a.withColumn("kind", F.when(F.col("log_offset") % 3 == 0, "red").otherwise("green"))
    return r, a


def _brute_pairs(r, a):
    rp, ap = r.toPandas(), a.toPandas()
    m = ap.merge(rp, on="station_id", suffixes=("_a", "_r"))
    m = m[m.station_id.notna()]
    m = m[(m.ts_a - m.ts_r).abs() <= pd.Timedelta(seconds=10)]
    return sorted(zip(m.log_offset_a, m.log_offset_r))


def test_band_join_matches_brute_force(sides):
    r, a = sides
    got = sorted((x.alert_log_offset, x.reading_log_offset) for x in band_join(a, r).collect())
    want = _brute_pairs(r, a)
    assert got == want
    assert len(got) > 50


def test_band_counts_match_brute_force(sides):
    r, a = sides
    got = {
        x.log_offset: (x.n_any, x.n_red)
        for x in band_match_counts(r, a, {"n_any": F.lit(True), "n_red": F.col("kind") == "red"}).collect()
    }
    rp, ap = r.toPandas(), a.toPandas()
    for row in rp.itertuples():
        if row.station_id is None:
            assert row.log_offset not in got
            continue
        near = ap[(ap.station_id == row.station_id) & ((ap.ts - row.ts).abs() <= pd.Timedelta(seconds=10))]
        assert got[row.log_offset] == (len(near), int((near.kind == "red").sum())), row


def test_band_counts_keep_unkeyed(sides):
    r, a = sides
    out = band_match_counts(r, a, {"n": F.lit(True)}, keep_unkeyed=True)
    assert out.count() == r.count()
    assert out.where(F.col("station_id").isNull() & (F.col("n") != 0)).count() == 0


def test_lateness_matches_brute_force(spark):
    rnd = random.Random(3)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows, clock = [], {0: 0, 1: 0}
    for off in range(300):
        p = off % 2
        clock[p] += rnd.randint(0, 5)
        lag = rnd.choice([0, 0, 0, 21, 22, 60])
        rows.append((None, None, start + timedelta(seconds=clock[p] - lag), p, off))
    df = spark.createDataFrame(rows, RAW_RECORD)
    got = {r.log_partition: (r.records, r.late_records, r.max_lag_seconds) for r in lateness_by_partition(df, "t", 21, chunk_size=7).collect()}
    for p in (0, 1):
        seen, late, lag, n = None, 0, 0.0, 0
        for _, _, ts, part, _ in rows:
            if part != p:
                continue
            n += 1
            if seen is not None:
                behind = (seen - ts).total_seconds()
                late += behind > 21
                lag = max(lag, behind)
            seen = ts if seen is None else max(seen, ts)
        assert got[p] == (n, late, lag)
