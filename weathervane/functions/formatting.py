"""Unit conversion and text rendering as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_fahrenheit(celsius: Column) -> Column:
    """``c * 9 / 5 + 32`` in double precision, applied after aggregating."""
    return celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def format_temperature(celsius: Column) -> Column:
    """One decimal place, always with a dot. The exact value of the double is rounded,
    half to even: ``20.25`` gives ``20.2``, and ``0.35``, which is stored as a little less, ``0.3``."""
    return F.call_function("format_number", celsius, F.lit("0.0"))


def format_alert_date(ts: Column) -> Column:
    """ISO local text of a timestamp in the session time zone."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def number_to_text(x: Column) -> Column:
    return x.cast("string")
