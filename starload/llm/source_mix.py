"""Mix sources to target weights by repeating documents a Poisson-distributed number of times.

A source's rate is how often its documents must occur on average for the source to get its share of
the mix. Each document's count is the inverse of the Poisson distribution with that mean, taken at a
number in [0, 1) that a seeded hash derives from the document's identifier. Every task computes it
alone, and a rerun gives the same mix. The copies are then dealt out in a global random order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.text import unit_hash
from starload.session import materialize
from starload.sources.tables import read_table

#: The table of sources is broadcast up to this many rows, and joined by shuffle beyond it.
BROADCAST_SOURCES = 20_000


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(means: pd.Series) -> pd.Series:
    """The Poisson distribution function at 0, 1, 2, ... for each mean, until it rounds to 1."""

    def steps(mean: float) -> np.ndarray:
        if not mean > 0:
            return np.ones(1)
        k = np.arange(int(mean + 12 * math.sqrt(mean) + 30))
        log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        cdf = np.cumsum(np.exp(k * math.log(mean) - mean - log_factorial))
        return cdf[: int(np.searchsorted(cdf, 1 - 2.0**-52)) + 1]

    return means.map(steps)


def source_rates(
    docs: DataFrame, weights: DataFrame | None, flatten: float, source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Per source: its size in bytes of text and the mean number of times its documents are to occur."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1  # one more, as a text of no bytes still takes a place
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).cast("double").alias("bytes"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    sources = materialize(sources.fillna(0.0, ["weight"]))
    total = sources.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sources.select("source", "bytes", (share * F.lit(total["bytes"] or 0.0) / F.col("bytes")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    flatten: float = 0.7,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat documents so that sources get their target share of the text, in random order.

    ``weights`` (source, weight) names the target shares, which need not add up to 1; a source without a
    weight gets none. Without ``weights`` a source's share follows its size to the power ``flatten``.
    The mix has about as much text as ``docs``. Returns the columns of ``docs`` and ``copy``, counted from
    1 (an existing ``copy`` is replaced). A null source is a source of its own. Rows with the same
    identifier and text are repeated equally often; an empty table gives an empty mix.
    """
    rates = materialize(
        source_rates(docs, weights, flatten, source_col, text_col).select(
            F.struct("source").alias("_source"), poisson_steps("rate").alias("_steps")
        )
    )
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # A struct that holds a null equals another such struct, so a null source finds its rate.
    drawn = unit_hash(seed, F.col(id_col), F.xxhash64(text_col))
    placed = (
        docs.drop("copy")
        .withColumn("_source", F.struct(F.col(source_col).alias("source")))
        .join(rates, "_source")
        .withColumn("_drawn", drawn)
        .withColumn("copy", F.explode(F.expr("sequence(0, size(filter(_steps, p -> p <= _drawn)))")))
        .filter("copy > 0")
        .withColumn("_place", unit_hash(seed + 1, F.col(id_col), F.col("copy"), F.col("_drawn")))
        .drop("_source", "_steps", "_drawn")
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.repartitionById(parts, F.floor(F.col("_place") * parts).cast("int"))
    return dealt.sortWithinPartitions("_place").drop("_place")


def mixed_documents(spark, folder: str) -> DataFrame:
    """The documents mixed so that large sources give way to small ones, ready to be read in order."""
    return mix_sources(read_table(spark, folder, "documents"))
