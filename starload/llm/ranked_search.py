"""Rank all documents for each item of a query set by their shared words, weighted by rarity and document length.

Documents are first restricted to the words of the items. Many then look the same: they hold the same words equally often
and have the same length penalty. Such a class of documents has one score for each item, so it is scored once.
Classes are grouped by a hash of the bag together with the bag itself, so that equal hashes never merge different ones.
The best classes of each item are then expanded to their documents by ascending identifier.

No more than ``top`` documents of a class, and ``top`` classes of an item, can be among an item's best. Spark drops the
others before the shuffle, so a text that a third of all documents share costs no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.bags import add_word_bags, split_words
from starload.session import materialize
from starload.sources.tables import read_table

#: Items that are ranked in one pass over the documents, and bytes of their texts. More items take more passes.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 500, 100_000


def word_weight(documents: int, holding: int) -> int:
    """A word's weight in thousandths: greater the fewer of the documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_classes(weights: np.ndarray, top: int):
    """From classes of documents to the best of a task for each item; ``weights`` has a row per word, a column per item."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"item": [], "score": [], "first": [], "class": []}, dtype=np.int64)
        for batch in batches:
            scores = np.zeros((len(batch), weights.shape[1]))
            for row, (penalty, words, counts) in enumerate(zip(batch["penalty"], batch["words"], batch["counts"], strict=True)):
                counts = counts.astype(np.int64)
                # Whole numbers below 2**53 add up exactly in doubles.
                scores[row] = (1_000_000_000 * counts // (1000 * counts + 20 * penalty)).astype(float) @ weights[words]
            row, item = np.nonzero(scores > 0)
            found = {"item": item, "score": scores[row, item].astype(np.int64)}
            found |= {name: batch[name].to_numpy(np.int64)[row] for name in ("first", "class")}
            best = pd.concat([best, pd.DataFrame(found)]).sort_values(["item", "score", "first"], ascending=[True, False, True])
            best = best.groupby("item").head(top)
        yield best

    return rank


def rank_block(docs: DataFrame, items: list[tuple], id_type: str, top: int) -> DataFrame:
    """The best documents (doc_id, text) of some items, given as their identifiers and sets of words."""
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*[words for _, words in items]))
    bags = materialize(add_word_bags(docs, vocabulary).drop("text"))
    documents, length = bags.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = dict(bags.select(F.explode("words").alias("word")).groupBy("word").count().collect())

    weights = np.zeros((len(vocabulary), len(items)))
    place = {word: i for i, word in enumerate(vocabulary)}
    for item, (_, words) in enumerate(items):
        for word in (place[w] for w in words):
            weights[word, item] = word_weight(documents, holding.get(word, 0))

    bag = ["penalty", "words", "counts"]
    penalty = F.expr(f"50 + (50 * n_words * {documents}L) div {max(length, 1)}L")
    some = bags.filter("size(words) > 0").withColumn("penalty", penalty)
    some = some.withColumn("hash", F.xxhash64(*bag)).withColumn("node", F.monotonically_increasing_id())
    of_class = Window.partitionBy("hash", *bag).orderBy(F.asc_nulls_last("doc_id"), "node")
    members = some.withColumns({
        "place": F.row_number().over(of_class),
        "class": F.first("node").over(of_class.rowsBetween(Window.unboundedPreceding, 0)),
    })
    members = materialize(members.filter(F.col("place") <= top))

    # A class without identifiers comes after all others.
    first = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("first")
    classes = members.filter("place = 1").select("class", first, *bag)
    scored = classes.mapInPandas(best_classes(weights, top), "item long, score long, first long, class long")
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    winners = scored.withColumn("place", F.row_number().over(by_class)).filter(F.col("place") <= top).drop("place", "first")

    by_document = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "node")
    ranked = winners.join(members.select("class", "doc_id", "node"), "class").withColumn("rank", F.row_number().over(by_document))
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], f"item long, item_id {id_type}")
    return ranked.filter(F.col("rank") <= top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. Only scores above 0 count; equal
    scores rank by ascending identifier, null identifiers last. Null and empty texts match nothing. Items that share an identifier,
    or have none, are one item with the words of all their texts. Repeated documents rank each. If either table is empty, so is the result.
    """
    items = items.select(F.col(item_col).alias("item_id"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size, number = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(size // BYTES_AT_ONCE, number // ITEMS_AT_ONCE) + 1
    ranked = None
    for block in range(blocks):
        words: dict = {}
        for name, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            words.setdefault(name, set()).update(split_words(text))
        found = rank_block(docs, list(words.items()), items.schema["item_id"].dataType.simpleString(), top)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked


def documents_of_items(spark, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
