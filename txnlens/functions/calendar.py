"""Calendar parts of an event timestamp (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.config import HIGH_RISK_HOURS, WEEKEND_DAYS


def hour(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def month(ts: Column) -> Column:
    return F.month(ts)


def quarter(ts: Column) -> Column:
    return F.quarter(ts)


def day_name(ts: Column) -> Column:
    return F.date_format(ts, "EEEE")


def month_name(ts: Column) -> Column:
    return F.date_format(ts, "MMMM")


def is_weekend(ts: Column) -> Column:
    return F.weekday(ts).isin(*WEEKEND_DAYS)


def is_high_risk_hour(ts: Column) -> Column:
    return F.hour(ts).isin(*HIGH_RISK_HOURS)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The four numeric calendar features added to the profiling view."""
    return {"hour": hour(ts), "day_of_week": day_of_week(ts), "month": month(ts), "quarter": quarter(ts)}
