"""Tracking more attributes in a loaded bike dimension, against the brute-force model."""

import pytest
from pyspark.sql import functions as F

import bike_model as M
from table_helpers import rows, table_dir
from starload.operators import audit, scd2
from starload.plans import star
from starload.plans.bikes import FEED_CLOCK
from starload.plans.warehouse import LoadInterrupted, Warehouse
from starload.sources.tables import read_table

ADDED = ("year", "frame_colors")


def _restated(folder, monkeypatch):
    """(versions, facts) of the model with the added attributes; versions that existed before keep their keys."""
    lines = M.read_lines(folder)
    earlier = {(v["id"], v["valid_from"]): v["surrogateId"] for v in M.load(lines)[0]}
    monkeypatch.setattr(M, "TRACKED", (*M.TRACKED, *ADDED))
    dim, facts = M.load(lines)
    added = sorted((v["valid_from"], v["id"]) for v in dim if (v["id"], v["valid_from"]) not in earlier)
    keys = earlier | {(key, at): n for n, (at, key) in enumerate(added, len(earlier) + 1)}
    changed = {v["surrogateId"]: keys[v["id"], v["valid_from"]] for v in dim}
    assert set(earlier.values()) < set(changed.values())
    versions = [(changed[v["surrogateId"]], v["id"], *[v[f] for f in M.TRACKED], *[v[c] for c in ("valid_from", "valid_to", "isActive", "entryHash")]) for v in dim]
    return sorted(versions, key=repr), sorted(((f["surrogateId"], changed.get(f["bike_sk"])) for f in facts), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restated_history_equals_the_model(spark, monkeypatch, name):
    assert rows(star.dim_track_new_attributes(spark, table_dir(name))) == _restated(table_dir(name), monkeypatch)[0]


def test_readers_change_to_dimension_and_facts_together(spark, monkeypatch, tmp_path):
    narrow = Warehouse(str(tmp_path), FEED_CLOCK)
    narrow.load(read_table(spark, table_dir("sf0.001"), "landed_lines"))
    before = rows(narrow.dimension(spark)), rows(narrow.facts(spark))
    with pytest.raises(LoadInterrupted):
        narrow.track(spark, *ADDED, stop_after="facts")
    assert (rows(narrow.dimension(spark)), rows(narrow.facts(spark))) == before
    wide = narrow.track(spark, *ADDED)
    want = _restated(table_dir("sf0.001"), monkeypatch)
    ties = wide.facts(spark).select("surrogateId", "bike_sk")
    assert (rows(wide.dimension(spark)), rows(ties)) == want
    again = wide.track(spark, *ADDED)
    assert (rows(again.dimension(spark)), rows(again.facts(spark).select("surrogateId", "bike_sk"))) == want


def test_later_loads_and_a_dimension_taken_over(spark, tmp_path):
    """Tracking before the last batches are loaded gives the same history as tracking after them."""
    folder = table_dir("sf0.001")
    lines, old = read_table(spark, folder, "landed_lines"), read_table(spark, folder, "bike_versions")
    histories = []
    for name, first in (("before", range(1, 51)), ("after", None)):
        wh = Warehouse(f"{tmp_path}/{name}", FEED_CLOCK)
        wh.take_over(audit.repair_history(old, scd2.BIKE_SPEC))
        wh.load(lines, batches=first)
        taken = wh.dimension(spark).select("surrogateId", "id", "valid_from")
        wh = wh.track(spark, *ADDED)
        wh.load(lines)
        dim = wh.dimension(spark)
        assert taken.exceptAll(dim.select(taken.columns)).isEmpty()
        assert dim.groupBy("surrogateId").count().filter("count > 1").isEmpty()
        histories.append(rows(dim.drop("surrogateId")))
        assert not dim.filter(F.col("year").isNotNull()).isEmpty()
    assert histories[0] == histories[1]
