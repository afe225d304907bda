"""Toxicity scores from the labelled examples nearest to a text, with those examples as evidence.

Texts are compared by the cosine of their TF-IDF vectors over the words that tell toxic texts from others. An inverted index lists,
for each word, the examples that hold it, in blocks of examples, along with the greatest weight in each block. These bound
what any example of a block can reach, so a search goes through the blocks by falling bound and stops once no other block can hold a
nearer example. The result is exact.

The nearest examples vote with weights that fall with their distance. Votes become probabilities by a rising step function, fitted to the
votes on the examples themselves. No document is ever its own evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.bags import add_word_bags
from starload.llm.text import ascii_lower, unit_hash
from starload.session import materialize
from starload.sources.tables import read_table

#: A text is called toxic from this score on.
TOXIC = 0.5

#: Examples that vote, examples in a block of the index, and steps of the votes' scale.
NEIGHBOURS, BLOCK, STEPS = 15, 64, 50

#: How far a word's count in toxic examples must lie above chance, in standard deviations: far enough that few of a million words get there by luck.
LEAST_DEVIATION = 7.0

#: Searches that a task remembers before it starts afresh.
CACHED_SEARCHES = 50_000


def tell_tale_words(examples: DataFrame, most_words: int) -> list[bytes]:
    """The words of ``examples`` (text, toxic) that occur in toxic ones far more often than chance would have it."""
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return []
    words = F.array_distinct(F.split(ascii_lower(F.col("text")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    counts = examples.select("toxic", F.explode(words).alias("word")).filter("word != ''")
    counts = counts.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    share = toxic / total
    deviation = (F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = counts.filter(deviation > LEAST_DEVIATION)
    return [r[0].encode() for r in telling.orderBy(deviation.desc(), "word").select("word").limit(most_words).collect()]


@dataclass
class Examples:
    """A block-max inverted index of examples: their unit vectors by word, sorted so that alike ones share a block."""

    ids: list
    toxic: np.ndarray
    idf: np.ndarray
    postings: dict[int, tuple] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: list[tuple], idf: np.ndarray) -> Examples:
        """Index rows (doc_id, toxic, words, counts)."""
        weighted = [(words, cls.unit(words, counts, idf)) for _, _, words, counts in rows]
        order = sorted(range(len(rows)), key=lambda i: (weighted[i][0][int(np.argmax(weighted[i][1]))], str(rows[i][0])))
        index = cls([rows[i][0] for i in order], np.array([rows[i][1] for i in order], float), idf)
        lists: dict[int, list] = {}
        for place, i in enumerate(order):
            for word, weight in zip(*weighted[i], strict=True):
                lists.setdefault(int(word), []).append((place, weight))
        for word, found in lists.items():
            places, weights = np.array([p for p, _ in found]), np.array([w for _, w in found])
            blocks, starts = np.unique(places // BLOCK, return_index=True)
            ends = np.append(starts[1:], len(places))
            index.postings[word] = places, weights, blocks, np.maximum.reduceat(weights, starts), dict(
                zip(blocks.tolist(), zip(starts.tolist(), ends.tolist(), strict=True), strict=True)
            )
        return index

    @staticmethod
    def unit(words, counts, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * idf[words]
        return weights / np.linalg.norm(weights)

    def nearest(self, words: np.ndarray, counts: np.ndarray, number: int) -> list[tuple[int, float]]:
        """The places and cosines of the ``number`` nearest examples that share a word, nearest first, ties by place."""
        query = [(self.postings[w], q) for w, q in zip(words.tolist(), self.unit(words, counts, self.idf), strict=True) if w in self.postings]
        bounds = np.zeros(len(self.ids) // BLOCK + 1)
        for (_, _, blocks, most, _), q in query:
            bounds[blocks] += q * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or (len(best) == number and bounds[block] < -best[-1][0] - 1e-9):
                break
            cosines = np.zeros(BLOCK)
            for (places, weights, _, _, spans), q in query:
                if block in spans:
                    start, end = spans[block]
                    cosines[places[start:end] - block * BLOCK] += q * weights[start:end]
            found = np.flatnonzero(cosines)
            best = sorted(best + list(zip((-cosines[found]).tolist(), (found + block * BLOCK).tolist(), strict=True)))[:number]
        return [(place, -cosine) for cosine, place in best]


def vote(index: Examples, usual: float):
    """From bags of words to ``vote``, the weighted share of toxic examples among the nearest, and ``evidence``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for batch in batches:
            votes, evidence = [], []
            for doc_id, words, counts in zip(batch["doc_id"], batch["words"], batch["counts"], strict=True):
                key = words.tobytes() + counts.tobytes()
                if key not in known:
                    if len(known) > CACHED_SEARCHES:
                        known.clear()
                    known[key] = index.nearest(words, counts, NEIGHBOURS + 1)
                near = [(p, c) for p, c in known[key] if index.ids[p] != doc_id][:NEIGHBOURS]
                weights = np.array([1 / (1.1 - c) for _, c in near])
                toxic = index.toxic[[p for p, _ in near]] if near else np.empty(0)
                votes.append(float((weights @ toxic + usual) / (weights.sum() + 1)))
                evidence.append([{"doc_id": index.ids[p], "toxic": int(index.toxic[p]), "cosine": min(c, 1.0)} for p, c in near])
            yield batch.drop(columns=["words", "counts"]).assign(vote=votes, evidence=evidence)

    return count


def rising_steps(counts: list[tuple[int, int, int]]) -> np.ndarray:
    """A probability for each of STEPS + 1 votes that never falls, from (step, examples, toxic ones) by pooling neighbours."""
    pools: list[list[float]] = []
    for step, number, toxic in sorted(counts):
        pools.append([float(step), float(number), float(toxic)])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, number, toxic = pools.pop()
            pools[-1][1] += number
            pools[-1][2] += toxic
    if not pools:
        return np.zeros(STEPS + 1)
    return np.interp(np.arange(STEPS + 1), [p[0] for p in pools], [p[2] / p[1] for p in pools])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, most_words: int = 5_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted, evidence``.

    ``labels`` (doc_id, toxic) marks examples, of which about ``sample_docs`` are drawn by a hash of the identifier; held-out documents,
    a fifth of all, and null labels teach nothing. Word counts over the corpus cover all documents. ``evidence`` lists the nearest examples with their
    label and cosine. A text without any telling word, such as an empty or null one, has no evidence and scores as such examples do.
    Repeated rows are scored each. Without both toxic and other examples every score is the examples' toxic share, 0 without any. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labelled = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~held_out).dropDuplicates(["doc_id"])
    share = sample_docs / max(labelled.count(), 1)
    labelled = labelled.filter(unit_hash(13, F.col("doc_id")) < share)

    vocabulary = tell_tale_words(rows.join(labelled, "doc_id"), most_words)
    bags = materialize(add_word_bags(rows, vocabulary).drop("text", "n_words"))
    holding = dict(bags.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    idf = np.log((bags.count() + 1) / (np.array([holding.get(i, 0) for i in range(len(vocabulary))]) + 0.5))

    examples = materialize(bags.join(labelled, "doc_id"))
    plain = examples.filter("size(words) = 0").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    usual = plain[1] / max(plain[0], 1)
    telling = examples.filter("size(words) > 0")
    index = Examples.build(
        [(r["doc_id"], r["toxic"], np.array(r["words"]), np.array(r["counts"])) for r in telling.select("doc_id", "toxic", "words", "counts").collect()], idf
    )
    kind = docs.schema[id_col].dataType.simpleString()
    evidence = f"vote double, evidence array<struct<doc_id: {kind}, toxic: int, cosine: double>>"
    step = F.round(F.col("vote") * STEPS).cast("int").alias("step")
    tried = telling.select("doc_id", "toxic", "words", "counts").mapInPandas(vote(index, usual), f"doc_id {kind}, toxic int, {evidence}")
    steps = rising_steps([tuple(r) for r in tried.groupBy(step).agg(F.count("*"), F.sum("toxic")).collect()])

    voted = bags.mapInPandas(vote(index, usual), f"doc_id {kind}, {evidence}")
    probability = F.element_at(F.lit(steps.tolist()), step + 1)
    score = F.when(F.size("evidence") > 0, probability).otherwise(F.lit(float(usual)))
    return voted.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
