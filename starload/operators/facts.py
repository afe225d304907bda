"""Factless theft facts: one row per staged record, labelled and tied to a bike version.

A record counts as ``stolen`` only when its ``stolen`` field is JSON true or
exactly the string "true"; everything else, the field missing included, is
``found``. The location is ``stolen_location`` for a theft and
``location_found`` otherwise. The date is the UTC day of ``date_stolen`` read
as epoch seconds.

Each fact's ``bike_sk`` is the surrogate key of the version of its bike that
was valid at its batch's load time, not at the theft date: versions are dated
by load time, so a theft usually precedes all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import epoch_seconds_to_date
from starload.operators.keys import with_dense_key

STOLEN = "stolen"
FOUND = "found"
FACT_COLUMNS = ["surrogateId", "bikeid", "date", "fact", "location", "batch_id", "bike_sk"]


def classify(typed: DataFrame, flag: str = "stolen") -> DataFrame:
    """Add ``fact`` ('stolen' or 'found') and the matching ``location``."""
    is_stolen = F.coalesce(F.col(flag), F.lit(False))
    return typed.withColumns({
        "fact": F.when(is_stolen, F.lit(STOLEN)).otherwise(F.lit(FOUND)),
        "location": F.when(is_stolen, F.col("stolen_location")).otherwise(F.col("location_found")),
    })


def event_rows(typed: DataFrame) -> DataFrame:
    """Fact columns without keys: bikeid, date, fact, location, plus the record's lineage."""
    labelled = classify(typed)
    return labelled.withColumns({
        "bikeid": F.col("id").try_cast("long"),
        "date": epoch_seconds_to_date(F.col("date_stolen")),
    })


def event_facts(typed: DataFrame, order: list[str], start: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Facts with a dense ``surrogateId`` after ``start`` in ``order``, and the columns to ``keep``."""
    carried = dict.fromkeys([*order, *keep, "batch_id", "id", "batch_ts", "bikeid", "date", "fact", "location"])
    rows = event_rows(typed).select(*carried)  # raw documents would be shuffled and written along
    return with_dense_key(rows, "surrogateId", [F.col(c) for c in order], start=start)


def version_at(pairs: DataFrame, dim: DataFrame, key: str, ts: str, dim_key: str = "id",
               surrogate: str = "surrogateId") -> DataFrame:
    """For distinct (key, ts) pairs, the surrogate key of the version valid at ``ts``.

    The pairs are reduced first, so a bike with many facts costs one row per
    load time here, and the range condition only meets that bike's versions.
    """
    distinct_pairs = pairs.select(key, ts).filter(F.col(key).isNotNull()).distinct()
    versions = dim.select(
        F.col(dim_key).alias("_vkey"), F.col(surrogate).alias("_vsk"), "valid_from", "valid_to"
    )
    cond = (
        (F.col(key) == F.col("_vkey"))
        & (F.col("valid_from") <= F.col(ts))
        & (F.col(ts) < F.col("valid_to"))
    )
    return distinct_pairs.join(versions, cond, "inner").select(key, ts, F.col("_vsk").alias("bike_sk"))


def resolve_keys(facts: DataFrame, dim: DataFrame, key: str = "id", ts: str = "batch_ts") -> DataFrame:
    """Add ``bike_sk``: the version of ``key`` valid at ``ts``; NULL for a NULL key.

    Facts without a key match nothing. They join under made-up keys, so that they do not all meet in one task.
    """
    versions = version_at(facts, dim, key, ts).withColumnsRenamed({key: "_key", ts: "_ts"})
    spread = F.coalesce(F.col(key), F.concat(F.lit("none "), F.col("surrogateId")))
    joined = facts.withColumn("_join", spread).join(versions, (F.col("_join") == F.col("_key")) & (F.col(ts) == F.col("_ts")), "left")
    return joined.drop("_join", "_key", "_ts")
