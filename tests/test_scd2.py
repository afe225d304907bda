"""Type-2 operators on small invented extracts: step-wise apply, one-pass backfill and keys."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starload.operators import scd2
from starload.operators.keys import with_dense_key
from starload.operators.scd2 import OWNER_SPEC

T1, T2, T3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
SCHEMA = "sugid bigint, id string, name string, postcode string"


def _extract(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _dim(df):
    return sorted((r["sugId"], r["userId"], r["postcode"], r["valid_from"], r["valid_to"], r["isActive"])
                  for r in df.collect())


def test_four_user_walkthrough(spark):
    # Made-up owners, two of whom move between the daily extracts.
    first = _extract(spark, [(1, "idA", "nameA", "pA"), (2, "idB", "nameB", "pB"),
                             (3, "idC", "nameC", "pC"), (4, "idD", "nameD", "pD")])
    second = _extract(spark, [(5, "idA", "nameA", "pA"), (6, "idB", "nameB", "pB"),
                              (7, "idC", "nameC", "pC2"), (8, "idD", "nameD", "pD2")])
    d1 = scd2.initial_load(first, OWNER_SPEC, T1)
    assert [r["userHash"] for r in d1.orderBy("sugId").limit(1).collect()] == ["cae18e3f8a8f9b0ee110ad5b94a3c515"]
    changed = scd2.changed_rows(scd2.latest_per_key(second, OWNER_SPEC), d1, OWNER_SPEC)
    assert sorted(r["id"] for r in changed.collect()) == ["idC", "idD"]
    applied = scd2.apply(d1, second, OWNER_SPEC, T2)
    end = scd2.OPEN_END
    assert _dim(applied) == [
        (1, "idA", "pA", T1, end, True), (2, "idB", "pB", T1, end, True),
        (3, "idC", "pC", T1, T2, False), (4, "idD", "pD", T1, T2, False),
        (5, "idC", "pC2", T2, end, True), (6, "idD", "pD2", T2, end, True),
    ]
    # Applying the same extract again later changes nothing.
    assert _dim(scd2.apply(applied, second, OWNER_SPEC, T3)) == _dim(applied)


def test_new_keys_only_with_insert_new(spark):
    first = _extract(spark, [(1, "idA", "n", "p")])
    second = _extract(spark, [(2, "idA", "n", "p"), (3, "idZ", "n", "p")])
    d1 = scd2.initial_load(first, OWNER_SPEC, T1)
    latest = scd2.latest_per_key(second, OWNER_SPEC)
    assert [r["userId"] for r in scd2.new_versions(latest, d1, OWNER_SPEC, T2).collect()] == ["idZ"]
    only_changed = scd2.Scd2Spec(**{**OWNER_SPEC.__dict__, "insert_new": False})
    assert scd2.new_versions(latest, d1, only_changed, T2).count() == 0


def test_backfill_equals_applying_batches_one_by_one(spark):
    rng = random.Random(7)
    rows, sugid = [], 0
    for batch in range(1, 7):
        for key in rng.sample(["k1", "k2", "k3", "k4", "k5"], rng.randint(1, 5)):
            for _ in range(rng.randint(1, 2)):  # repeated keys within one batch
                sugid += 1
                rows.append((sugid, batch, key, "name", rng.choice(["A", "B", None, ""])))
    df = spark.createDataFrame(rows, "sugid bigint, batch bigint, id string, name string, postcode string")
    df = df.withColumn("ts", F.make_timestamp_ntz(F.lit(2026), F.lit(1), F.col("batch").cast("int"),
                                                  F.lit(0), F.lit(0), F.lit(0)))
    one_pass = scd2.backfill(df, OWNER_SPEC, "batch", "ts")
    dim = None
    for batch in range(1, 7):
        part = df.filter(F.col("batch") == batch)
        ts = dt.datetime(2026, 1, batch)
        if part.count() == 0:
            continue
        dim = scd2.initial_load(part, OWNER_SPEC, ts) if dim is None else scd2.apply(dim, part, OWNER_SPEC, ts)
        dim = dim.cache()
    cols = OWNER_SPEC.columns
    assert sorted(tuple(r) for r in one_pass.select(*cols).collect()) == sorted(tuple(r) for r in dim.select(*cols).collect())
    # Laws: one active version per key; periods meet; neighbours differ.
    by_key = {}
    for r in one_pass.collect():
        by_key.setdefault(r["userId"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert [r["isActive"] for r in versions].count(True) == 1 and versions[-1]["isActive"]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and a["userHash"] != b["userHash"]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), (F.col("id") % 3).alias("g"))
    expected = {(r["g"], r["k"]): i + 1 for i, r in enumerate(sorted(df.collect(), key=lambda r: (r["g"], r["k"])))}
    for parts in (1, 3, 8):
        keyed = with_dense_key(df.repartition(parts), "sk", [F.col("g"), F.col("k")], start=0, num_partitions=parts)
        assert {(r["g"], r["k"]): r["sk"] for r in keyed.collect()} == expected
    continued = with_dense_key(df, "sk", [F.col("g"), F.col("k")], start=1000)
    assert sorted(r["sk"] for r in continued.collect()) == list(range(1001, 1501))
