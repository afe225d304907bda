import math
from collections import Counter

import pytest
from corpus_rows import empty, frame, odd_texts, prose
from pyspark.sql import functions as F

from starload.llm.source_mix import mix_sources
from starload.llm.text import unit_hash


def share_of(mixed, source) -> float:
    sizes = {r["source"]: r["bytes"] for r in mixed.groupBy("source").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    return sizes.get(source, 0) / sum(sizes.values())


def test_sources_reach_their_target_shares(spark):
    texts = [prose(i, 20) for i in range(6_000)]
    docs = frame(spark, texts, sources=("big", "big", "big", "big", "small", "none"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 0.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*[c for c in docs.columns if c != "copy"], "copy"]
    assert share_of(mixed, "small") == pytest.approx(0.75, abs=0.03)
    assert share_of(mixed, "none") == 0
    assert mixed.count() == pytest.approx(len(texts), rel=0.06)
    copies = mixed.groupBy("doc_id").agg(F.max("copy").alias("last"), F.count("*").alias("n"), F.countDistinct("copy").alias("different"))
    assert copies.filter("last != n or different != n").count() == 0


def test_counts_follow_the_poisson_distribution(spark):
    docs = frame(spark, ["same size"] * 8_000, sources=("a", "b"))
    weights = spark.createDataFrame([("a", 0.25), ("b", 0.75)], "source string, weight double")
    counts = mix_sources(docs, weights).filter("source = 'b'").groupBy("doc_id").count().collect()
    assert sum(r["count"] for r in counts) / 4_000 == pytest.approx(1.5, abs=0.08)
    assert 1 - len(counts) / 4_000 == pytest.approx(0.223, abs=0.03)  # exp(-1.5) of the documents are left out
    assert sum(r["count"] == 1 for r in counts) / 4_000 == pytest.approx(0.335, abs=0.03)


def test_mix_is_the_same_however_rows_are_dealt(spark):
    docs = frame(spark, [*odd_texts(), *[prose(i, 9) for i in range(200)]], sources=("a", None, "b"))
    one, other = (sorted((r["doc_id"], r["copy"]) for r in mix_sources(d).collect()) for d in (docs, docs.repartition(11, "text")))
    assert one == other
    assert {r["source"] for r in mix_sources(docs).select("source").collect()} == {"a", None, "b"}


def test_order_mixes_sources(spark):
    docs = frame(spark, [prose(i, 9) for i in range(2_000)], sources=("a", "b"))
    order = [r["doc_id"] for r in mix_sources(docs.coalesce(1).sortWithinPartitions("source", "doc_id")).collect()]
    rising = sum(x < y for x, y in zip(order, order[1:], strict=False)) / len(order)
    assert rising == pytest.approx(0.5, abs=0.05)


def test_no_rows(spark):
    assert mix_sources(empty(spark)).collect() == []


def poisson_count(mean: float, drawn: float) -> int:
    """How many times a document occurs: the smallest count whose cumulative probability exceeds the drawn number."""
    count, term = 0, math.exp(-mean)
    total = term
    while total <= drawn:
        count += 1
        term *= mean / count
        total += term
    return count


def test_copies_equal_an_inverted_distribution_document_by_document(spark):
    texts = [*odd_texts(), *[prose(i, 5 + i % 60) for i in range(600)]]
    docs = frame(spark, texts, sources=("a", "b", "b", None, "c"))
    shares = {"a": 1.0, "b": 0.5, "c": 3.0}
    got = Counter(r["doc_id"] for r in mix_sources(docs, spark.createDataFrame(list(shares.items()), "source string, weight double"), seed=5).collect())

    size = Counter()
    rows = docs.select("doc_id", "source", "text", unit_hash(5, F.col("doc_id"), F.xxhash64("text")).alias("drawn")).collect()
    for r in rows:
        size[r["source"]] += len((r["text"] or "").encode()) + 1
    for r in rows:
        mean = shares.get(r["source"], 0.0) / sum(shares.values()) * sum(size.values()) / size[r["source"]]
        assert got[r["doc_id"]] == poisson_count(mean, r["drawn"]), r["doc_id"]
    assert max(got.values()) > 3
