"""The calendar (date) dimension.

One row per day from ``start``: the date, year, month, three-letter month
name, day of month, weekday as text (0 = Sunday ... 6 = Saturday), ISO-8601
week of year and day of year. Small numbers are SMALLINT.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_DAYS = 10000
CALENDAR_COLUMNS = ["MY_DATE", "YEAR", "MONTH", "MONTH_NAME", "DAY_OF_MON", "DAY_OF_WEEK", "WEEK_OF_YEAR", "DAY_OF_YEAR"]


def calendar_end(start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> dt.date:
    """Last day covered by the calendar."""
    return start + dt.timedelta(days=days - 1)


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    d = F.col("MY_DATE")
    small = "smallint"
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("MY_DATE")).select(
        d,
        F.year(d).cast(small).alias("YEAR"),
        F.month(d).cast(small).alias("MONTH"),
        F.date_format(d, "MMM").alias("MONTH_NAME"),
        F.dayofmonth(d).cast(small).alias("DAY_OF_MON"),
        (F.dayofweek(d) - 1).cast("string").alias("DAY_OF_WEEK"),
        F.weekofyear(d).cast(small).alias("WEEK_OF_YEAR"),
        F.dayofyear(d).cast(small).alias("DAY_OF_YEAR"),
    )


def in_calendar(date_col, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS):
    """True when a date has a calendar row (NULL for a NULL date)."""
    return date_col.between(F.lit(start), F.lit(calendar_end(start, days)))
