"""Exact duplicates of whole texts, found by merging sorted digest runs up a tree.

Each input partition forms a run: its distinct digests in order, each with the identifier to keep and
the number of copies. Rounds then merge ``fan_in`` neighbouring runs into one until a single run is
left, which is still spread over tasks by digest. Each round sorts what it brings together, keeps one row of each text,
and is written before the next. A text's 64-bit digest orders the runs; rows merge
only when the SHA-256 of the texts agrees too, so that two texts that share a digest stay apart.

The answers go back down the same tree. Every merge and every join has the run in its key, so that a
text with a third of all rows never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text import ascii_lower
from starload.session import materialize
from starload.sources.tables import read_table

RUN_KEY = ["digest", "sha"]


def merge_runs(runs: DataFrame, fan_in: int, pick: Callable[[str], Column]) -> DataFrame:
    """Merge ``fan_in`` neighbouring runs into one: equal digests meet in order, and one row of them goes on."""
    merged = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
    equal = Window.partitionBy("run", *RUN_KEY)
    return (
        merged.withColumns({
            "keep_id": pick("keep_id").over(equal),
            "group_size": F.sum("group_size").over(equal),
            "place": F.row_number().over(equal.orderBy(F.lit(0))),
        })
        .filter("place = 1")
        .drop("place")
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """One row per input row: which copy of its text stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
    ``keep`` is ``smallest`` or ``largest``: the identifier that stays of each group. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``. Rows with a null identifier count in
    ``group_size`` and stay only when no copy has an identifier; rows repeated with one identifier
    are all kept or all dropped. An empty table gives an empty result. Other columns are ignored.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    digests = materialize(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id",
            F.spark_partition_id().alias("run"),
            F.xxhash64("text").alias("digest"),
            F.unhex(F.sha2("text", 256)).alias("sha"),
        )
    )
    last_run = digests.agg(F.max("run")).first()[0] or 0

    runs = digests.groupBy("run", *RUN_KEY).agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    levels = [materialize(runs.sortWithinPartitions("run", *RUN_KEY))]
    while last_run > 0:
        levels.append(materialize(merge_runs(levels[-1], fan_in, pick)))
        last_run //= fan_in

    # A text that occurs once needs no answer from above.
    answers = levels[-1].filter("group_size > 1")
    for below in levels[-2::-1]:
        below = below.select("run", *RUN_KEY, F.floor(F.col("run") / fan_in).cast("int").alias("parent"))
        answers = below.join(answers.withColumnRenamed("run", "parent"), ["parent", *RUN_KEY]).drop("parent")

    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(answers, ["run", *RUN_KEY], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_copies(spark, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: the newest, which has the largest id."""
    return duplicate_groups(read_table(spark, folder, "documents"), keep="largest")
