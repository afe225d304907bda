"""Small made-up documents for the tests, odd ones among them."""

import random

from pyspark.sql import types as T

VOCABULARY = [a + b for a in ("ba", "de", "fi", "go", "ku", "la", "me", "no", "pi", "ru") for b in ("lan", "mor", "nis", "tek", "vul", "sar", "dim", "rop")]

#: Columns beside doc_id and text have names that operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, copy string, fingerprint string, node long, score string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, ties, one very long text, and characters of all kinds."""
    return [
        None, "", " \t\r\n\x0b\x0c ", "Ab", "ab", "AB", "É é   x", "one two three", "\x00 nul \x1f unit", "日本語 テキスト 😀 👩‍👩‍👧",
        "tab\tand\nline  ends \n\n\n", "<|endoftext|> end <|endoftext|>", "a" * 30_000, prose(0, 60_000),
    ]


def frame(spark, texts, first_id: int = 1, langs=("en",), sources=("web",)):
    """Documents of the texts, numbered from ``first_id`` on, in several partitions."""
    rows = [
        (first_id + i, text, langs[i % len(langs)], sources[i % len(sources)], "x", None, i, "y") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, linked) -> dict:
    """The smallest node that each node reaches, by looking at every pair."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def field_types(df) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}
