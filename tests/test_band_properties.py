"""Property test: the slotted band join equals a brute-force join on any
small input, including negative times and pairs exactly on the band edge."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weathervane.operators.band import band_join, band_match_counts, near_slots

BASE = datetime(1970, 1, 1, tzinfo=timezone.utc)
row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-60_000, max_value=60_000))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(row, max_size=25), alerts=st.lists(row, max_size=15))
def test_band_join_equals_brute_force(spark, readings, alerts):
    schema = "station_id string, log_offset long, ts timestamp"

    def frame(rows):
        return spark.createDataFrame(
            [(k, i, BASE + timedelta(milliseconds=ms)) for i, (k, ms) in enumerate(rows)], schema
        )

    got = sorted((r.alert_log_offset, r.reading_log_offset) for r in band_join(frame(alerts), frame(readings)).collect())
    want = sorted(
        (i, j)
        for i, (ka, ta) in enumerate(alerts)
        for j, (kr, tr) in enumerate(readings)
        if ka is not None and ka == kr and abs(ta - tr) <= 10_000
    )
    assert got == want


def test_readings_left_out_are_far_from_all_alerts(spark):
    schema = "station_id string, log_offset long, ts timestamp"

    def frame(rows):
        return spark.createDataFrame([(k, i, BASE + timedelta(milliseconds=ms)) for i, (k, ms) in enumerate(rows)], schema)

    readings = frame([(k, ms) for k in ("a", "b", None) for ms in range(-90_000, 90_001, 2_500)])
    alerts = frame([("a", -10_000), ("a", -10_000), ("a", 3), ("b", 59_999), (None, 0), ("c", 0)])
    counts = lambda rows: {
        r.log_offset: r.n for r in band_match_counts(rows, alerts, {"n": F.lit(True)}).where("n > 0").collect()
    }
    near = near_slots(readings, alerts)
    assert counts(near) == counts(readings)
    assert len(counts(readings)) < near.count() < 40
    assert near_slots(readings, alerts.limit(0)).count() == 0
