"""Durable batch loads: recovery after a stop at each write, batch order, reruns and marks."""

import pytest
from pyspark.sql import functions as F

from table_helpers import table_dir
from starload.operators import scd2
from starload.plans.bikes import FEED_CLOCK, RunStarts
from starload.plans.warehouse import BatchOrderError, ConstraintError, LoadInterrupted, Warehouse
from starload.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, table_dir("sf0.001"), "landed_lines").filter(F.col("batch_id") <= 12)


@pytest.fixture(scope="module")
def clean(spark, lines, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("clean")), FEED_CLOCK)
    wh.load(lines)
    return wh


def _state(wh, spark):
    dim = sorted(tuple(r) for r in wh.dimension(spark).collect())
    facts = sorted((tuple(r) for r in wh.facts(spark).collect()), key=repr)
    return dim, facts


@pytest.mark.parametrize("step", ["stage", "dim", "facts"])
def test_stop_after_a_write_then_rerun_equals_clean_load(spark, lines, clean, tmp_path, step):
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    wh.load(lines, batches=range(1, 7))
    with pytest.raises(LoadInterrupted):
        wh.load(lines, batches=[7], stop_after=step)
    assert 7 not in wh.logged_batches(spark)
    # Readers see logged batches only.
    assert wh.facts(spark).filter(F.col("batch_id") == 7).count() == 0
    wh.load(lines)
    assert _state(wh, spark) == _state(clean, spark)


def test_second_run_changes_nothing_and_marks_stay(spark, lines, clean):
    before = sorted(tuple(r) for r in clean.log(spark).collect())
    assert clean.load(lines) == []
    clean.mark(spark, clean.logged_batches(spark))
    assert sorted(tuple(r) for r in clean.log(spark).collect()) == before
    assert clean.pending(spark).count() == 0


def test_batch_not_after_the_last_logged_is_refused(spark, lines, tmp_path):
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    wh.load(lines, batches=[5, 6])
    with pytest.raises(BatchOrderError):
        wh.load(lines, batches=[3])


def test_pending_after_marking_half(spark, lines, tmp_path):
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    wh.stage_batches(lines)
    wh.mark(spark, range(1, 7))
    pending = {r[0] for r in wh.pending(spark).select("batch_id").distinct().collect()}
    staged = {r[0] for r in wh.stage(spark).select("batch_id").distinct().collect()}
    assert pending == {b for b in staged if b > 6}
    marks = {r["batch_id"]: r["ingested_at"] for r in wh.stage(spark).select("batch_id", "ingested_at").distinct().collect()}
    assert all((marks[b] == FEED_CLOCK.ts_of(b)) if b <= 6 else marks[b] is None for b in marks)


#: Made-up faults in what a load writes: the table, what happens to its rows, and the violations that must be found.
FAULTS = {
    "required": ("dim", lambda rows: rows.withColumn("entryHash", F.when(F.col("surrogateId") != 1, F.col("entryHash"))), ("dim", "entryHash", "1")),
    "unique": ("facts", lambda rows: rows.unionByName(rows.filter("surrogateId = 2")), ("facts", "surrogateId", "2")),
    "reference": ("facts", lambda rows: rows.withColumn("bike_sk", F.when(F.col("surrogateId") == 3, -1).otherwise(F.col("bike_sk"))), ("facts", "bike_sk", "3")),
}


@pytest.mark.parametrize("check", FAULTS)
def test_a_run_that_breaks_a_constraint_is_held_back_whole(spark, lines, tmp_path, monkeypatch, check):
    faulty, spoil, violation = FAULTS[check]
    write = Warehouse._replace
    monkeypatch.setattr(Warehouse, "_replace", lambda self, rows, table, *rest: write(self, spoil(rows) if table == faulty else rows, table, *rest))
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    with pytest.raises(ConstraintError) as caught:
        wh.load(lines, batches=[1, 2])
    assert caught.value.checks == [check]
    assert [tuple(r) for r in wh.violations(spark).select("table_name", "column_name", "key").collect()] == [violation]
    assert wh.logged_batches(spark) == set() and wh.dimension(spark) is None and wh.facts(spark).count() == 0
    monkeypatch.undo()
    assert wh.load(lines, batches=[1, 2]) == [1, 2]
    assert wh.facts(spark).count() == wh.stage(spark).count() > 3


def test_a_repeated_run_keeps_its_start(spark, lines, tmp_path):
    starts = RunStarts(spark, f"{tmp_path}/starts")
    wh = Warehouse(f"{tmp_path}/warehouse", starts)
    first = starts.start(1)
    with pytest.raises(LoadInterrupted):
        wh.load(lines, batches=[1], stop_after="facts")
    wh.clock = RunStarts(spark, f"{tmp_path}/starts")  # as a new process would read them
    assert wh.clock.start(1) == first
    wh.load(lines, batches=[1])
    second = wh.clock.start(2)
    wh.load(lines, batches=[2])
    assert second > first
    assert {r[0] for r in wh.dimension(spark).select("valid_from").distinct().collect()} == {first, second}
    assert {tuple(r) for r in wh.stage(spark).select("batch_id", "copied_at").distinct().collect()} == {(1, first), (2, second)}


def test_a_version_is_written_when_it_opens_and_when_it_closes(spark, lines, clean):
    """What the dimension takes on disk does not grow with the number of batches; the snapshot after each one can still be read."""
    dim = clean.dimension(spark)
    closed = dim.filter("not isActive").count()
    assert clean.read(spark, "dim").count() == dim.count() + closed and closed
    at = FEED_CLOCK.ts_of(6)
    then = dim.filter(F.col("valid_from") <= F.lit(at)).withColumn("isActive", F.col("valid_to") > F.lit(at))
    want = then.withColumn("valid_to", F.when(F.col("isActive"), scd2.open_end()).otherwise(F.col("valid_to")))
    assert sorted(map(tuple, clean.dimension(spark, at_batch=6).collect())) == sorted(map(tuple, want.select(dim.columns).collect()))
