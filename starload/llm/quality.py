"""Quality scores from a regularised quadratic discriminant over statistics of the text.

Each document becomes a short vector of statistics that need no language: how much of it is upper case,
symbols or digits, how long its words are, how often words and lines repeat. Per class a mean and a
covariance are gathered in one aggregation; the covariances are shrunk towards a diagonal so that they stay
invertible. A document's score is the class probability from the difference of the two Gaussian
log densities, whose Mahalanobis terms use Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.text import add_columns, held_out
from starload.session import materialize
from starload.sources.tables import read_table

STATISTICS = ["size", "upper", "symbols", "marks", "digits", "word_length", "repeated_words", "repeated_lines"]

#: A score below this rejects a document.
GOOD = 0.7

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
MARKS = b"!?"
SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in b"!?.,;:'\"()-")


def text_statistics(text: str) -> list[float]:
    """The statistics of one text. Shares are log odds with a few counts added, so that short texts stay near the middle."""
    data = text.encode()
    words = data.split()
    lines = Counter(line.strip() for line in data.split(b"\n") if line.strip())

    def share(part: float, whole: float, usual: float, weight: float = 100.0) -> float:
        return float(np.log((part + usual * weight) / (whole - part + (1 - usual) * weight)))

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    return [
        float(np.log(len(data) + 300.0)),
        share(count(LETTERS.upper()), len(data), 0.02),
        share(count(SYMBOLS), len(data), 0.002),
        share(count(MARKS), len(data), 0.002),
        share(count(b"0123456789"), len(data), 0.005),
        float(np.log((sum(map(len, words)) + 100.0) / (len(words) + 20.0))),
        share(len(words) - len(set(words)), len(words), 0.3),
        share(sum(len(x) * (n - 2) for x, n in lines.items() if n > 2), len(data), 0.01),  # twice is a header or footer
    ]


def add_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add STATISTICS of ``text_col`` as doubles; a null text counts as empty."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = np.array([text_statistics(t.as_py() or "") for t in texts]).reshape(-1, len(STATISTICS))
            return [pa.array(column) for column in rows.T]

        return compute

    return add_columns(df, [text_col], T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]), make)


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes: means, Cholesky factors of their covariances, and the log odds before any evidence."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            distance = np.linalg.solve(factor, (rows - mean).T)
            density.append(-0.5 * (distance**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -500, 500)))


def fit(labelled: DataFrame, label_col: str, columns: list[str], shrinkage: float = 0.05) -> QuadraticDiscriminant | None:
    """Fit both classes in one aggregation over all labelled rows; None if a class has fewer than two rows."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = (
        labelled.groupBy(F.col(label_col).alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(c) for c in columns]).alias("mean"),
            F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("covariance"),
        )
        .filter("label in (0, 1) and n > 1")
        .orderBy("label")
        .collect()
    )
    if [r["label"] for r in found] != [0, 1]:
        return None
    means, factors = [], []
    for row in found:
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["covariance"], strict=True):
            covariance[i, j] = covariance[j, i] = value
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-3 * np.eye(len(columns))
        means.append(np.array(row["mean"]))
        factors.append(np.linalg.cholesky(shrunk))
    return QuadraticDiscriminant(means, factors, float(np.log(found[1]["n"] / found[0]["n"])))


def fit_quality(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """Learn from the rows with statistics whose ``doc_id`` has a label and is not held out."""
    taught = measured.filter(~held_out(F.col("doc_id"))).join(labels.select("doc_id", "quality"), "doc_id")
    return fit(taught, "quality", STATISTICS)


def quality_score(model: QuadraticDiscriminant | None) -> Column:
    """The probability that a row with statistics is of good quality; 1 without a model, which rejects nothing."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf(T.DoubleType())
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.column_stack(columns)))

    return probability(*STATISTICS)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``, from one pass over the texts.

    ``labels`` (doc_id, quality) teaches the two classes, 0 and 1; held-out documents and null labels teach
    nothing. ``predicted`` is 1 from a score of GOOD on. Null and empty texts get the score of a text
    without words; repeated rows are scored each. Without two labelled documents of each class every score is 1. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    measured = materialize(add_statistics(rows).drop("text"))
    scored = measured.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality_score(fit_quality(measured, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is GOOD or better, with their columns; texts are read twice but never shuffled."""
    model = fit_quality(materialize(add_statistics(docs.select("doc_id", "text")).drop("text")), labels)
    return add_statistics(docs).filter(quality_score(model) >= GOOD).select(*docs.columns)


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
