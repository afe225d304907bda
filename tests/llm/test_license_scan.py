import re

import pytest
from corpus_rows import empty, frame, odd_texts, prose

from starload.llm.license_scan import BASE_PHRASES, evaluate_expression, scan_licences


@pytest.mark.parametrize(
    ("expression", "licences", "permissive"),
    [
        ("MIT", {"mit"}, True),
        ("GPL-2.0-only OR MIT AND Apache-2.0", {"gpl-2.0-only", "mit", "apache-2.0"}, True),
        ("(GPL-2.0-only OR MIT) AND AGPL-3.0-only", {"gpl-2.0-only", "mit", "agpl-3.0-only"}, False),
        ("GPL-2.0-only WITH Classpath-exception-2.0 or isc", {"gpl-2.0-only with classpath-exception-2.0", "isc"}, True),
    ],
)
def test_expressions(expression, licences, permissive):
    assert evaluate_expression(expression) == (licences, permissive)


@pytest.mark.parametrize("malformed", ["", "MIT OR", "OR MIT", "(MIT", "MIT)", "MIT ISC", "(MIT OR ISC) WITH x", "()", "MIT AND AND ISC", "with", "MIT OR (ISC OR) Zlib"])
def test_malformed_expressions(malformed):
    assert evaluate_expression(malformed) is None


def plain_scan(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_equal_a_search_word_by_word(spark):
    texts = [
        *odd_texts(), "All rights reserved.", "ALL-RIGHTS/reserved all rights reserved", "small rights reserved", "cc by cc by cc by-sa CC BY", "ccby cc  \n by",
        "GNU General Public License, all\x00rights reserved é", "é cc by é", "écc by", f"{prose(1, 500)} cc by {prose(2, 500)} general public license",
    ]
    got = {r["doc_id"]: r for r in scan_licences(frame(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain_scan(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_tags_and_notices(spark):
    texts = [
        "// SPDX-License-Identifier: MIT OR GPL-2.0-only\ncode", "/* SPDX-License-Identifier: (MIT */ x", "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: GPL-3.0-only\nSPDX-License-Identifier: MIT", "nothing here",
    ]
    got = [(r["labels"], r["permissive"], r["score"]) for r in scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [("gpl-2.0-only,mit", True, 1.0), ("", None, 0.5), ("mit", None, 0.8), ("gpl-3.0-only,mit", False, 1.0), ("", None, 0.0)]
    assert scan_licences(empty(spark)).collect() == []


def test_long_expressions_are_read_whole(spark):
    names = [f"licenseref-{i}" for i in range(3_000)]
    texts = [f"SPDX-License-Identifier: {' AND '.join(['MIT'] * 400)} AND GPL-3.0-only\ncode", f"x License-Expression: {' OR '.join(names)} */ y"]
    got = [(r["labels"], r["permissive"], r["score"]) for r in scan_licences(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [("gpl-3.0-only,mit", False, 1.0), (",".join(sorted(names)), False, 1.0)]
