"""Connected components of a large graph, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.lookup import look_up
from starload.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the smallest node that it reaches.

    Each round ties a node's larger neighbours, then its smaller ones, to the smallest of them. The links of
    a component become a star around its smallest node after a number of rounds that grows with the
    logarithm of its size. The links of a node with very many are dealt to several tasks. Rounds are written to the checkpoint folder. Links from a node to itself are
    ignored; links with a null side too.
    """
    edges = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = look_up(both.filter("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(larger.distinct())

        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = look_up(larger, smallest, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.unionByName(smallest.withColumnRenamed("least", "b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def fingerprint(edges: DataFrame) -> tuple:
    """A number of rows and an order-free checksum, to see whether a round changed anything."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), checksum).first())
