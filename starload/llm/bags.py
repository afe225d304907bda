"""Texts as bags of known words, for operators that look only at a bounded vocabulary."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starload.llm.license_scan import WORD_BYTES
from starload.llm.text import add_columns


def split_words(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.encode().lower().translate(WORD_BYTES).split()


def add_word_bags(df: DataFrame, vocabulary: list[bytes], text_col: str = "text") -> DataFrame:
    """Add ``n_words``, and the text's words that stand in ``vocabulary``: ``words``, their places there in order, and ``counts``.

    A null text has no words. Existing columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    added = T.StructType().add("n_words", T.LongType())
    added.add("words", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType()))

    def make():
        place = {word: i for i, word in enumerate(shared.value)}.get

        def compute(texts: pa.Array) -> list[pa.Array]:
            sizes, ends, bags = [], [0], []
            for text in texts:
                words = split_words(text.as_py() or "")
                found = Counter(map(place, words))
                found.pop(None, None)
                sizes.append(len(words))
                bags += sorted(found.items())
                ends.append(len(bags))
            pairs = np.array(bags, np.int32).reshape(-1, 2)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.ascontiguousarray(c))) for c in pairs.T]
            return [pa.array(sizes, pa.int64()), *lists]

        return compute

    return add_columns(df, [text_col], added, make)
