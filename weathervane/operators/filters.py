"""Alert selections: by exact type and by recency of the alert's own date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane.functions.parsing import recency_cutoff

RED = "red"
LOOKBACK = "2 hours"


def is_type(alert_type: str = RED, col: str = "type") -> Column:
    """Exact, case-sensitive match: ``RED`` and `` red`` are not ``red``."""
    return F.coalesce(F.col(col) == F.lit(alert_type), F.lit(False))


def is_recent(as_of: str | None, lookback: str = LOOKBACK, col: str = "alert_date") -> Column:
    """Alert dated strictly after ``as_of - lookback``; future dates count."""
    return F.coalesce(F.col(col) > recency_cutoff(as_of, lookback), F.lit(False))


def alerts_of_type(alerts: DataFrame, alert_type: str = RED) -> DataFrame:
    return alerts.where(is_type(alert_type))


def recent_alerts(alerts: DataFrame, as_of: str | None, lookback: str = LOOKBACK) -> DataFrame:
    return alerts.where(is_recent(as_of, lookback))


def recent_alerts_of_type(
    alerts: DataFrame, as_of: str | None, alert_type: str = RED, lookback: str = LOOKBACK
) -> DataFrame:
    return alerts.where(is_type(alert_type) & is_recent(as_of, lookback))
