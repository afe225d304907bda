"""Joins with a table of one row per key, when some keys have very many rows on the other side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that meet in one task. Only keys with more are split.
PART_ROWS = 1_000_000


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The inner join of ``rows`` with ``table``, which has one row per ``key``.

    The rows of a frequent key are dealt to several tasks, each with a copy of the key's row in ``table``. The list of frequent
    keys is broadcast: it has less than one entry per ``PART_ROWS`` rows. Null keys match nothing.
    """
    parts = F.ceil(F.count("*") / PART_ROWS).alias("_parts")
    frequent = F.broadcast(rows.groupBy(key).agg(parts).filter("_parts > 1"))
    known = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = rows.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), known)).drop("_parts")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), known - 1))
    copied = table.join(frequent, key, "left").withColumn("_part", copies).drop("_parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")
