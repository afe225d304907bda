import random
import zlib

import numpy as np
import pytest
from corpus_rows import empty, frame, odd_texts, prose

from starload.llm.quality import fit, keep_good, score_quality


def junk(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["BUY NOW!!!", "$$$", "click >>> here", "#1 #1", "WIN 100%"]) for _ in range(rng.randint(10, 60)))


def labelled(spark, texts, good):
    return spark.createDataFrame([*[(i, int(good(i))) for i in range(1, len(texts) + 1)], (-5, 1), (1_000_000, None)], "doc_id long, quality int")


def test_held_out_documents_get_the_right_class(spark):
    texts = [prose(i, 20 + i % 90) if i % 3 else junk(i) for i in range(1, 601)]
    got = score_quality(frame(spark, texts), labelled(spark, texts, lambda i: i % 3)).collect()
    assert len(got) == len(texts)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    unseen = [r["predicted"] == bool(r["doc_id"] % 3) for r in got if r["held_out"]]
    assert len(unseen) > 100 and sum(unseen) / len(unseen) > 0.97


def test_labels_of_held_out_documents_teach_nothing(spark):
    texts = [prose(i, 40) if i % 2 else junk(i) for i in range(1, 201)]
    docs = frame(spark, texts)

    def flipped(i):
        return i % 2 if zlib.crc32(str(i).encode()) % 4 != 2 else 1 - i % 2

    one, other = ({r["doc_id"]: r["score"] for r in score_quality(docs, labelled(spark, texts, g)).collect()} for g in (lambda i: i % 2, flipped))
    assert one == pytest.approx(other)


def test_class_densities_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2)) * [1, 3] + [0, 5]
    y = (x[:, 0] > 0).astype(int)
    table = spark.createDataFrame([(int(c), *map(float, r)) for c, r in zip(y, x, strict=True)], "kind int, a double, b double")
    model = fit(table, "kind", ["a", "b"], shrinkage=0.2)
    logs = []
    for c in (0, 1):
        rows = x[y == c]
        cov = np.cov(rows.T, bias=True)
        cov = 0.8 * cov + 0.2 * np.diag(np.diag(cov)) + 1e-3 * np.eye(2)
        away = x - rows.mean(axis=0)
        logs.append(np.log(len(rows)) - 0.5 * np.log(np.linalg.det(cov)) - 0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away))
    assert model.probability(x) == pytest.approx(1 / (1 + np.exp(logs[0] - logs[1])))


def test_odd_rows_are_scored_and_filtered(spark):
    texts = [*odd_texts(), *[prose(i, 50) if i % 2 else junk(i) for i in range(100)]]
    labels = labelled(spark, texts, lambda i: (i - len(odd_texts()) - 1) % 2)
    docs = frame(spark, texts)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs.union(docs), labels).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}


def test_too_few_labels(spark):
    nothing = labelled(spark, [], bool)
    assert score_quality(empty(spark), nothing).collect() == []
    docs = frame(spark, [prose(1, 50), None])
    assert [r["score"] for r in score_quality(docs, nothing).collect()] == [1.0, 1.0]
    assert keep_good(docs, nothing).count() == 2
