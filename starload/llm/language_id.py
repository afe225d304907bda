"""Language identification that looks up words first and backs off to shorter and shorter letter groups.

A known word scores its log frequency in each language. An unseen word is scored by its letter groups of the
greatest length of which the model knows one, from LONGEST_GROUP letters down to one. The frequencies come from a bounded
sample of labelled documents; every text is then scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.text import add_columns, held_out, unit_hash
from starload.session import materialize
from starload.sources.tables import read_table

LONGEST_GROUP = 4

#: Unseen words that a task remembers before it starts afresh.
CACHED_WORDS = 300_000

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies per language (one column each) of words and of letter groups."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    groups: dict[str, int]
    group_scores: np.ndarray

    def score_unseen(self, word: str) -> np.ndarray:
        """The mean score of the word's longest known letter groups; its start and end count as letters."""
        marked = f"^{word}$"
        for length in range(LONGEST_GROUP, 0, -1):
            parts = [marked[i : i + length] for i in range(len(marked) - length + 1)]
            known = [self.groups[p] for p in parts if p in self.groups]
            if known:
                return self.group_scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


def log_frequencies(rows: list, key: str, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Each row's key with its place, and add-one-half smoothed log frequencies by language."""
    counts = np.array([[r[f"n{i}"] for i in range(len(languages))] for r in rows], float)
    counts = counts.reshape(len(rows), len(languages)) + 0.5
    return {r[key]: i for i, r in enumerate(rows)}, np.log(counts / counts.sum(axis=0))


def sample_shares(sizes: dict[str, int], sample_docs: int) -> dict[str, float]:
    """The share of each language's documents to sample: equal numbers, and what small languages lack goes to the larger."""
    shares, left = {}, float(sample_docs)
    for place, (language, size) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        taken = min(size, left / (len(sizes) - place))
        shares[language] = taken / size
        left -= taken
    return shares


def fit_languages(
    docs: DataFrame,
    sample_docs: int = 20_000,
    max_entries: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Count words and letter groups by language over about ``sample_docs`` documents with a language.

    The sample is drawn by a hash of the identifier, for each language on its own so that rare ones are learnt too, and
    takes whole texts. The model keeps the
    ``max_entries`` most frequent words and as many letter groups.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = labelled.groupBy(lang_col).count().orderBy(lang_col).collect()
    languages = [r[0] for r in sizes]
    shares = sample_shares({r[0]: r[1] for r in sizes}, sample_docs)
    share = F.coalesce(*[F.when(F.col(lang_col) == x, F.lit(s)) for x, s in shares.items()], F.lit(0.0))
    sample = labelled.filter(unit_hash(7, F.col(id_col)) < share)

    per_language = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    words = materialize(
        sample.select(F.col(lang_col).alias("lang"), F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
        .filter("word != ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    groups = words.select(
        "lang",
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.lit(LONGEST_GROUP)),
                    lambda size: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1))),
                        lambda start: F.substr(marked, start, size),
                    ),
                )
            )
        ).alias("letters"),
    )

    def most_frequent(df: DataFrame, key: str) -> list:
        if not languages:
            return []
        return df.groupBy(key).agg(F.sum("n").alias("n"), *per_language).orderBy(F.desc("n"), key).limit(max_entries).collect()

    return LanguageModel(
        languages,
        *log_frequencies(most_frequent(words, "word"), "word", languages),
        *log_frequencies(most_frequent(groups, "letters"), "letters", languages),
    )


def identify_languages(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of the probability, to every row.

    Null texts and texts without letters are ``und`` with score 0, as is every text if the model knows no
    language. Existing columns of these names are replaced. An empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        letters = re.compile(r"[^\W\d_]+").findall
        unseen: dict[str, np.ndarray] = {}

        def score_word(word: str) -> np.ndarray:
            if word in model.words:
                return model.word_scores[model.words[word]]
            if word not in unseen:
                if len(unseen) > CACHED_WORDS:
                    unseen.clear()
                unseen[word] = model.score_unseen(word)
            return unseen[word]

        def identify(text: str | None) -> tuple[str, float]:
            words = Counter(letters((text or "").lower()))
            for mixed in [w for w in words if not w.isalpha()]:  # fractions, raised digits and Roman numerals are no letters
                times = words.pop(mixed)
                for part in "".join(c if c.isalpha() else " " for c in mixed).split():
                    words[part] += times
            if not words or not model.languages:
                return UNKNOWN, 0.0
            total = np.array(list(words.values())) @ np.array([score_word(w) for w in words])
            weights = np.exp(total - total.max())
            best = int(weights.argmax())
            return model.languages[best], float(weights[best] / weights.sum())

        def identify_all(texts: pa.Array) -> list[pa.Array]:
            found = [identify(t.as_py()) for t in texts]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return identify_all

    return add_columns(df, [text_col], T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType()), make)


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = fit_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
