"""Reusable column expressions; all JVM-side, so they stay inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def nan_to_null(col: str | Column) -> Column:
    """NaN and NULL mean the same thing (missing); keep only NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def hour_of_day(time_col: str | Column = "Time") -> Column:
    """Hour 0..23 of seconds since the first transaction; negative seconds wrap around."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(F.pmod(t, F.lit(float(SECONDS_PER_DAY))) / SECONDS_PER_HOUR).cast("int")


def elapsed_day_of_week(time_col: str | Column = "Time") -> Column:
    """Elapsed days modulo 7 (not a calendar weekday)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.pmod(F.floor(t / SECONDS_PER_DAY), F.lit(7)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def sign_log1p(col: str | Column) -> Column:
    """sign(x) * ln(1 + |x|): a symmetric log that keeps negatives."""
    c = F.col(col) if isinstance(col, str) else col
    return F.signum(c) * F.log1p(F.abs(c))


TWO_PI = 2.0 * math.pi
