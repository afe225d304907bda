import random

import numpy as np
import pytest
from corpus_rows import empty, frame, odd_texts, prose

from starload.llm.toxicity import BLOCK, Examples, rising_steps, score_toxicity

#: Made-up insults.
INSULTS = ["zukkul", "drimmo", "vexnar", "plofti"]
LABELS = "doc_id long, toxic int, text string"


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    said = prose(seed, 60).split()
    for _ in range(rng.randint(2, 5)):
        said[rng.randrange(60)] = rng.choice(INSULTS)
    return " ".join(said)


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(5)
    bags = [np.sort(rng.choice(40, rng.integers(1, 8), replace=False)) for _ in range(5 * BLOCK + 9)]
    counts = [rng.integers(1, 6, len(b)) for b in bags]
    idf = rng.uniform(0.5, 5, 40)
    index = Examples.build([(i, i % 3 == 0, b, c) for i, (b, c) in enumerate(zip(bags, counts, strict=True))], idf)

    dense = np.zeros((len(bags), 40))
    for place, i in enumerate(index.ids):
        dense[place, bags[i]] = (1 + np.log(counts[i])) * idf[bags[i]]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    for words, number in zip(bags[:80], counts[:80], strict=True):
        query = np.zeros(40)
        query[words] = (1 + np.log(number)) * idf[words]
        cosines = dense @ (query / np.linalg.norm(query))
        got = index.nearest(words, number, 10)
        assert [c for _, c in got] == pytest.approx(sorted(cosines[cosines > 0])[::-1][:10])
        assert [cosines[p] for p, _ in got] == pytest.approx([c for _, c in got])


def test_steps_never_fall():
    assert rising_steps([]).tolist() == [0.0] * 51
    steps = rising_steps([(0, 90, 1), (10, 10, 4), (20, 10, 2), (50, 8, 8)])
    assert (np.diff(steps) >= 0).all() and steps[0] == pytest.approx(1 / 90) and steps[10] == 0.3 and steps[50] == 1


def test_held_out_texts(spark):
    texts = [insulting(i) if i % 5 == 0 else prose(i, 60) for i in range(1_200)]
    docs = frame(spark, [*texts, *odd_texts()])
    labels = spark.createDataFrame([(i, int(i % 5 == 1), "x") for i in range(1, 1_201)], LABELS)
    got = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == 1_200 + len(odd_texts())
    unseen = [r for i, r in got.items() if r["held_out"] and i <= 1_200]
    assert 150 < len(unseen) < 350
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 == 1) for r in unseen]) > 0.98
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    for r in unseen:
        assert r["doc_id"] not in [e["doc_id"] for e in r["evidence"]]
        assert not r["predicted"] or sum(e["toxic"] for e in r["evidence"]) > len(r["evidence"]) / 2
    assert {got[i]["predicted"] for i in range(1_201, 1_201 + len(odd_texts()))} == {0}


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, ""), (1, 1, ""), (2, None, "")], LABELS)
    nothing = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert [r["score"] for r in score_toxicity(docs, nothing).collect()] == [0.0] * 3
    assert [r["score"] for r in score_toxicity(docs, labels).collect()] == [1.0] * 3
    assert score_toxicity(empty(spark), labels).collect() == []
