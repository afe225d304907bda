"""Date expressions shared by the calendar and fact builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59 (UTC).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds BIGINT; NULL outside years 1..9999.

    Computed by whole-day arithmetic, so it does not depend on the session
    time zone and cannot overflow.
    """
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.date_add(F.lit(dt.date(1970, 1, 1)), days))


def timestamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone) for a naive datetime."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


def add_days(ts: Column, days: Column) -> Column:
    """``ts + days`` for a TIMESTAMP_NTZ and an integral day count."""
    return ts + F.make_dt_interval(days.cast("int"))
