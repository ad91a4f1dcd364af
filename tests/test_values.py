"""Edge values of single expressions."""

from pyspark.sql import functions as F

from tests.conftest import raw
from tests.test_golden_reports import READINGS
from weathervane.functions.formatting import format_temperature
from weathervane.operators.aggregates import mean_by
from weathervane.operators.decode import bad_readings, decode_readings


def test_text_that_closes_its_own_array_is_malformed(spark):
    # Broken records made up for the test.
    good = READINGS[0][1]
    rows = [("1", good, 0), ("1", good + ",0]", 1), ("1", good + ",0],[1", 2), ("1", good + "]", 3), ("1", good + ",1", 4)]
    assert decode_readings(raw(spark, rows)).count() == 1
    assert {r.reason for r in bad_readings(raw(spark, rows)).collect()} == {"malformed_json"}


def test_mean_stays_within_the_range(spark):
    readings = spark.createDataFrame([("a", 0.1)] * 3, "station string, temperature double")
    assert mean_by(readings, "station").first().averageTemp == 0.1


def test_temperature_text_rounds_the_exact_value(spark):
    values = spark.createDataFrame([(0.35,), (20.25,), (-7.0,), (0.25,), (1234.56,)], "t double")
    assert [r[0] for r in values.select(format_temperature(F.col("t"))).collect()] == ["0.3", "20.2", "-7.0", "0.2", "1234.6"]
