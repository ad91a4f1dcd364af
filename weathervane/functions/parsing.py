"""Temperature and alert-date parsing as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and fraction, after a comma or dot;
# blanks around it are allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\s*$"

# ISO local date-time: yyyy-MM-ddTHH:mm, optionally :ss and 1 to 9 fraction
# digits. No zone, no space for the T.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def normalize_decimal_text(text: Column) -> Column:
    """Every comma becomes a dot (``20,5`` -> ``20.5``)."""
    return F.translate(text, ",", ".")


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def decimal_number(text: Column) -> Column:
    """Double from decimal text, infinite if there are too many digits; null for other
    text. The pattern check admits blanks only around the number, and the cast to double
    ignores them."""
    return F.when(text.rlike(DECIMAL_TEXT), normalize_decimal_text(text).try_cast("double"))


def parse_temperature_text(text: Column) -> Column:
    """Double from temperature text with a decimal comma or dot; null if not a
    finite decimal number."""
    value = decimal_number(text)
    return F.when(is_finite(value), value)


def is_finite(x: Column) -> Column:
    return F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def is_iso_local_date_time(text: Column) -> Column:
    return F.coalesce(text.rlike(ISO_LOCAL_DATE_TIME), F.lit(False))


def parse_alert_date(text: Column) -> Column:
    """Zone-less timestamp from ISO local text; null unless the text has the
    strict ISO form and names a real date and time.

    Missing seconds mean ``:00``; fraction digits past microseconds are dropped,
    not rounded.
    """
    with_seconds = F.when(F.length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(text)
    micros = F.substring(with_seconds, 1, len("2026-03-05T12:00:20.123456"))
    return F.when(is_iso_local_date_time(text), micros.try_cast("timestamp_ntz"))


def recency_cutoff(as_of: str | None, lookback: str = "2 hours") -> Column:
    """Zone-less moment ``lookback`` before ``as_of`` (now, when not given)."""
    base = F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    return base - F.expr(f"INTERVAL {lookback}")
