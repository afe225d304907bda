import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from corpus_rows import empty, frame, odd_texts, prose

from starload.llm import substring_dedup
from starload.llm.substring_dedup import remove_repeated_passages


def without_repeats(docs: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    """The same result from a table of every window's first place."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    first, gone = {}, {i: set() for i in docs}
    for i in sorted(docs):
        for start in range(len(words[i]) - window + 1):
            if first.setdefault(tuple(words[i][start : start + window]), (i, start)) != (i, start):
                gone[i].update(range(start, start + window))
    kept = {i: [w for k, w in enumerate(words[i]) if k not in gone[i]] for i in docs}
    return {i: (len(words[i]), len(gone[i]), " ".join(kept[i])) for i in docs}


@pytest.mark.parametrize("window", [20, 7])
def test_removed_words_equal_a_table_of_windows(spark, window):
    shared, short = prose(100, 55), prose(101, window - 1)
    texts = [
        *odd_texts(),
        *[f"{prose(i, 30)} {shared} {prose(i + 500, 10)}" for i in range(20)],
        *[f"{prose(i, 8)}\n{short}\t{prose(i + 600, 8)}" for i in range(10)],
        shared.upper(), f"{shared} {shared}", "again " * 60, prose(100, 55)[5:], *[prose(7, 40)] * 3,
    ]
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(frame(spark, texts), window).collect()}
    want = without_repeats(dict(enumerate(texts, 1)), window)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 1_000


def test_null_and_repeated_identifiers(spark):
    passage = prose(3, 25)
    rows = [(4, passage), (4, passage), (None, f"new {passage}"), (7, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"]) for r in got), key=repr) == sorted([(4, 25, 25), (4, 25, 25), (None, 26, 0), (7, 0, 0)], key=repr)
    assert remove_repeated_passages(empty(spark)).collect() == []


def test_different_texts_under_one_identifier_keep_their_own_words(spark):
    long, short, other = prose(11, 200), prose(12, 22), prose(13, 90)
    rows = [(4, long), (4, short), (4, short), (None, other), (None, prose(14, 5)), (None, other), (9, long)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(((r["doc_id"], r["text"]) for r in got), key=repr)
    assert kept == sorted([(4, long), (4, short), (4, ""), (None, other), (None, prose(14, 5)), (None, ""), (9, "")], key=repr)


def test_copies_of_one_text_spread_over_all_buckets(monkeypatch):
    monkeypatch.setattr(substring_dedup, "GATHERED", 5_000)
    docs = pd.DataFrame({"doc": range(2_000), "text": prose(5, 60)})
    places = Counter()
    for rows in substring_dedup.deal_windows(20, 10)(iter([docs])):
        for bucket, counts in zip(rows["bucket"], rows["counts"], strict=True):
            places[bucket] += int(np.frombuffer(counts, np.int32).sum())
    assert sum(places.values()) == 2_000 * 41
    assert max(places.values()) < 2 * 2_000 * 41 / 10
