"""File formats and the calendar: JSON documents on disk, NDJSON round trips, the date dimension."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.operators.calendar import CALENDAR_COLUMNS, date_dimension
from starload.plans.bikes import FEED_CLOCK
from starload.plans.warehouse import Warehouse


def _write(path, text):
    path.write_bytes(text.encode("utf-8"))


def test_calendar_dimension(spark):
    cal = date_dimension(spark)
    assert cal.columns == CALENDAR_COLUMNS
    assert cal.count() == 10000
    first = cal.orderBy("MY_DATE").first()
    last = cal.orderBy(F.desc("MY_DATE")).first()
    assert tuple(first) == (dt.date(2000, 1, 1), 2000, 1, "Jan", 1, "6", 52, 1)
    assert last["MY_DATE"] == dt.date(2027, 5, 18)
    types = dict(cal.dtypes)
    assert types["YEAR"] == "smallint" and types["DAY_OF_WEEK"] == "string"


def test_initialize_is_repeatable(spark, tmp_path):
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    wh.initialize(spark)
    wh.initialize(spark)
    assert wh.calendar_table(spark).count() == 10000
    assert wh.log(spark).count() == 0
