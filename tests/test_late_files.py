"""Files that arrive late or twice, batches without any accepted record, and loads dated by a clock.

The landed lines are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import bike_model as M
from starload.plans import star
from starload.plans.bikes import FEED_CLOCK
from starload.plans.warehouse import LoadInterrupted, Warehouse
from table_helpers import rows, table_dir

SCHEMA = "batch_id long, filename string, line_no int, landed_at timestamp_ntz, url string, line string"


def bike(key, text="a", **more):
    return json.dumps({"id": key, "description": text, "stolen": True, **more})


def landed_file(batch, name, lines, days_late=0, hour=9):
    at = dt.datetime(2026, 9, 1, hour) + dt.timedelta(days=batch - 1 + days_late)
    return [(batch, name, i, at, f"https://api.example/?page={i}", line) for i, line in enumerate(lines, 1)]


#: Batches 1 and 3 hold rejected files only. The last file of batch 2 comes after all others.
FILES = [
    landed_file(1, "f1", ["{bad"]),
    landed_file(2, "f2", [bike(1), bike(2), f"[{bike(3)}, {bike(1, 'b')}]"]),
    landed_file(3, "f3", [bike(1), '{"id": 1} trailing']),
    landed_file(4, "f4", [bike(1), bike(3, "c")]),
    landed_file(5, "f5", [bike(None), bike(2)]),
    landed_file(2, "late", [bike(2, "late"), bike(9)], days_late=40),
]


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """All files loaded at once."""
    wh = Warehouse(str(tmp_path_factory.mktemp("whole")), FEED_CLOCK)
    wh.load(spark.createDataFrame([r for f in FILES for r in f], SCHEMA))
    return wh


def state(wh, spark):
    stage = wh.stage(spark).withColumn("raw", F.to_json("raw")).drop("ingested_at")
    return [rows(t) for t in (wh.dimension(spark), wh.facts(spark), wh.quarantine(spark), stage)]


def land(spark, root, files):
    """Write files into a lake, with their inventory."""
    (root / "lake").mkdir(exist_ok=True)
    index = [(f[0][1], f[0][1], f[0][0], [r[4] for r in f], f[0][3]) for f in files]
    schema = "lake_name string, filename string, batch_id long, urls array<string>, landed_at timestamp_ntz"
    spark.createDataFrame(index, schema).write.mode("append").parquet(f"{root}/inventory")
    for f in files:
        (root / "lake" / f[0][1]).write_text("".join(r[5] + "\n" for r in f))


def test_one_batch_at_a_time_with_rejected_batches_between(spark, whole, tmp_path):
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    lines = spark.createDataFrame([r for f in FILES for r in f], SCHEMA)
    for batch in range(1, 6):
        assert wh.load(lines, batches=[batch]) == [batch]
    assert state(wh, spark) == state(whole, spark)


def test_rerun_with_a_mended_file_clears_its_old_bad_lines(spark, tmp_path):
    wh = Warehouse(str(tmp_path), FEED_CLOCK)
    with pytest.raises(LoadInterrupted):
        wh.load(spark.createDataFrame(FILES[0], SCHEMA), stop_after="stage")
    assert wh.quarantine(spark).count() == 1
    wh.load(spark.createDataFrame(landed_file(1, "f1", [bike(4)]), SCHEMA))
    assert wh.quarantine(spark).count() == 0 and wh.facts(spark).count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_by_run_times(spark, folder):
    lines = M.read_lines(table_dir(folder))
    arrived = {}
    for r in lines:
        arrived[r["filename"]] = max(r["landed_at"], arrived.get(r["filename"], r["landed_at"]))
    starts = [dt.datetime(2026, 9, 1) + dt.timedelta(days=d, minutes=m) for d in range(80) for m in (360, 810)]
    run = {f: next(i for i, s in enumerate(starts, 1) if s > at) for f, at in arrived.items()}
    dim, _ = M.load([r | {"batch_id": run[r["filename"]]} for r in lines], lambda n: starts[n - 1])
    got = star.load_pending_on_clock(spark, table_dir(folder))
    assert rows(got) == sorted((tuple(v[c] for c in got.columns) for v in dim), key=repr)


def test_takeover_of_an_old_dimension(spark):
    folder = table_dir("sf0.001")
    dim = star.legacy_takeover_load(spark, folder).collect()
    old = {r["surrogateId"] for r in spark.read.parquet(f"{folder}/bike_versions.parquet").select("surrogateId").collect()}
    new = sorted(r["surrogateId"] for r in dim if r["surrogateId"] not in old)
    assert new == list(range(max(old) + 1, max(old) + 1 + len(new))) and new
    by_id = {}
    for r in dim:
        by_id.setdefault(r["id"], []).append(r)
    landed_state = {v["id"]: v["entryHash"] for v in M.load(M.read_lines(folder))[0] if v["isActive"]}
    for key, versions in by_id.items():
        versions.sort(key=lambda r: r["valid_from"])
        assert [r["valid_to"] for r in versions[:-1]] == [r["valid_from"] for r in versions[1:]]
        assert [r["isActive"] for r in versions] == [False] * (len(versions) - 1) + [True]
        assert all(x["entryHash"] != y["entryHash"] for x, y in zip(versions, versions[1:], strict=False))
        assert versions[-1]["entryHash"] == landed_state.get(key, versions[-1]["entryHash"])
    assert set(landed_state) <= set(by_id)
