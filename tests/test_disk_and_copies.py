"""What a load leaves on disk, and copies of landed rows. All rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starload.plans.bikes import FEED_CLOCK
from starload.plans.warehouse import Warehouse
from starload.session import save, work_dir
from starload.sources import landed

LINE = "batch_id bigint, filename string, line_no int, landed_at timestamp_ntz, url string, line string"


def _lines(spark, rows):
    at = dt.datetime(2026, 9, 1, 8)
    return spark.createDataFrame([(batch, name, no, at, "u", text) for batch, name, no, text in rows], LINE)


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names)


def test_a_load_takes_less_disk_than_its_input(spark):
    text = "a city bike with a basket and a bell, " * 50
    rows = [(1 + i % 2, f"f{i % 20}", i, f'{{"id": {i}, "description": "{text}{i}"}}') for i in range(2000)]
    before = _bytes(spark.sparkContext.getCheckpointDir() or "/nowhere")
    wh = Warehouse(work_dir(spark, "disk"), FEED_CLOCK)
    wh.load(_lines(spark, rows))
    assert wh.dimension(spark).count() == wh.facts(spark).count() == 2000
    assert _bytes(spark.sparkContext.getCheckpointDir()) - before < sum(len(r[3]) for r in rows) / 2


def test_saved_rows_come_back_with_their_types(spark):
    rows = spark.range(3).select("id", F.parse_json(F.lit('{"a": [1]}')).alias("doc"), F.lit(None).cast("date").alias("day"))
    assert save(rows).dtypes == rows.dtypes
    assert sorted(map(tuple, save(rows).select("id", F.to_json("doc"), "day").collect())) == [(i, '{"a":[1]}', None) for i in range(3)]
    assert save(rows.filter("id > 5")).count() == 0


def test_copies_count_once_wherever_they_are(spark):
    rows = [(1, "whole", 1, "{}"), (1, "whole", 2, "{}")] * 2 + [(1, "part", 1, "{}"), (1, "part", 2, "[]"), (1, "part", 2, "[]"), (2, "once", 1, "x")]
    got = landed.without_copies(_lines(spark, rows)).select("filename", "line_no", "line").collect()
    assert sorted(map(tuple, got)) == [("once", 1, "x"), ("part", 1, "{}"), ("part", 2, "[]"), ("whole", 1, "{}"), ("whole", 2, "{}")]
