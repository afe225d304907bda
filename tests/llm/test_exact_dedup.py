import hashlib
import re

import pytest
from corpus_rows import empty, frame, odd_texts, prose

from starload.llm.exact_dedup import duplicate_groups


def normal(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("keep", "pick", "fan_in"), [("largest", max, 2), ("smallest", min, 16)])
def test_groups_equal_a_dictionary_of_texts(spark, keep, pick, fan_in):
    texts = [*odd_texts(), *["A text that makes up a third of all rows"] * 20, *[prose(i % 9, 12) for i in range(26)], "É", "é"]
    groups = {}
    for i, text in enumerate(texts, 1):
        groups.setdefault(normal(text), []).append(i)
    want = set()
    for text, ids in groups.items():
        sha = hashlib.sha256(text.encode()).hexdigest()
        want |= {(i, pick(ids), len(ids), i == pick(ids), sha) for i in ids}
    got = duplicate_groups(frame(spark, texts).repartition(9), keep=keep, fan_in=fan_in).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == want


def test_null_and_repeated_identifiers(spark):
    rows = [(None, "a"), (3, "A"), (3, "a"), (None, "b"), (None, "b")]
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), keep="largest").collect()
    found = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got), key=repr)
    assert found == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 2, True), (None, None, 2, True)], key=repr)
    assert duplicate_groups(empty(spark)).collect() == []
