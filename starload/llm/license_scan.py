"""Find licences in texts: notice phrases, and identifier tags with and/or/with expressions.

One Aho-Corasick automaton over a text's words finds every notice phrase in a single pass, and a second
one finds identifier tags in the lower-cased text. The expression after a tag is parsed with the
shunting-yard method and evaluated to the licences it names and whether permissive ones can meet it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starload.llm.text import add_columns
from starload.sources.tables import read_table

#: Phrases whose places are counted, with the label each one gives.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Words of well-known licence notices, with the licence's SPDX identifier in lower case.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the mit license": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc0 1 0 universal": "cc0-1.0",
    "dedicated to the public domain": "public-domain",
    "this is free and unencumbered software": "unlicense",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license version 1 0": "bsl-1.0",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "sil open font license": "ofl-1.1",
    "artistic license 2 0": "artistic-2.0",
    "do what the fuck you want to public license": "wtfpl",
    "server side public license": "sspl-1.0",
    "gnu free documentation license": "gfdl",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nd": "cc-by-nd",
    "open database license": "odbl",
}

#: What introduces a licence expression.
TAGS = ("spdx-license-identifier:", "license-expression:")

#: What ends an expression: its line, its comment, or a mark that no expression has.
EXPRESSION_END = re.compile(r"\n|\*/|-->|[,;\"'#]")

#: Bytes that belong to words once A-Z are in lower case: digits, a-z and all of non-ASCII. Others become spaces.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

BINDING = {"or": 1, "and": 2, "with": 3}

#: Licences that allow any use under terms no stricter than attribution.
PERMISSIVE = {"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "cc-by-4.0"}

RESULT = (
    T.StructType()
    .add("n_words", T.LongType())
    .add("n_base", T.LongType())
    .add("first_word", T.LongType())
    .add("last_word", T.LongType())
    .add("base_labels", T.StringType())
    .add("labels", T.StringType())
    .add("permissive", T.BooleanType())
    .add("score", T.DoubleType())
)


def evaluate_expression(expression: str) -> tuple[set[str], bool] | None:
    """The licences an expression names and whether it can be met with permissive ones; None if malformed.

    ``with`` binds closest and adds an exception to its licence, then ``and`` (both must be permissive),
    then ``or`` (one is enough).
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, right_free), (left, left_free) = values.pop(), values.pop()
        if operator == "with":
            (licence,), (exception,) = left, right
            values.append(({f"{licence} with {exception}"}, left_free))
        else:
            fewer, more = sorted((left, right), key=len)
            more |= fewer  # in place, so that a long list takes time in proportion to its length
            values.append((more, left_free or right_free if operator == "or" else left_free and right_free))

    after_value = False
    try:
        for match in re.finditer(r"[()]|[^\s()]+", expression):
            token = match[0].lower()
            if token in BINDING:
                if not after_value:
                    return None
                while waiting and BINDING.get(waiting[-1], 0) >= BINDING[token]:
                    apply(waiting.pop())
                waiting.append(token)
                after_value = False
            elif token == ")":
                if not after_value:
                    return None
                while waiting[-1] != "(":
                    apply(waiting.pop())
                waiting.pop()
            elif after_value:
                return None
            elif token == "(":
                waiting.append(token)
            elif re.fullmatch(r"[a-z0-9][a-z0-9.+:-]*", token):
                values.append(({token}, token in PERMISSIVE))
                after_value = True
            else:
                return None
        while waiting:
            apply(waiting.pop())
        (value,) = values
        return value
    except (IndexError, ValueError, TypeError):  # unbalanced, or an exception for a group of licences
        return None


def find_expressions(text: str, tags) -> Iterator[str]:
    """The whole expression after each tag, to the end of the line or of the comment."""
    lowered = text.lower() if text.isascii() else "".join(c.lower() if c.isascii() else c for c in text)
    stop = 0
    for end, _ in tags.iter(lowered):
        if stop <= end:  # else the tag stands in the expression before it, and both end together
            mark = EXPRESSION_END.search(lowered, end + 1)
            stop = mark.start() if mark else len(lowered)
        yield lowered[end + 1 : stop].strip(" \t\r.")


def scan_licences(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what each text says about its licence.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the number of places of the base phrases
    and the smallest and largest word at which one starts (null if there is none); ``base_labels`` and
    ``labels``, distinct, sorted and comma-joined; ``permissive``, whether permissive licences meet every
    tagged expression (null without one); and ``score``, the weight of the strongest evidence: 1 for a well-formed expression, 0.8 for a notice, 0.5 for a base phrase or a
    malformed expression, 0 for nothing. A null text counts as empty. Existing columns of these names are replaced. An empty table stays empty.
    """

    def make():
        import ahocorasick

        phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
        for phrase in {**BASE_PHRASES, **NOTICE_PHRASES}:
            phrases.add_word(f" {phrase} ", phrase)
        for tag in TAGS:
            tags.add_word(tag, tag)
        phrases.make_automaton()
        tags.make_automaton()

        def scan(text: str) -> tuple:
            words = text.encode().lower().translate(WORD_BYTES).split()
            joined = f" {b' '.join(words).decode()} "
            starts, base, labels, score = [], set(), set(), 0.0
            for end, phrase in phrases.iter(joined):
                if phrase in BASE_PHRASES:
                    starts.append(end - len(phrase) - 1)
                    base.add(BASE_PHRASES[phrase])
                    score = max(score, 0.5)
                if phrase in NOTICE_PHRASES:
                    labels.add(NOTICE_PHRASES[phrase])
                    score = max(score, 0.8)
            permissive = None
            for expression in find_expressions(text, tags):
                value = evaluate_expression(expression)
                score = max(score, 1.0 if value else 0.5)
                if value:
                    labels |= value[0]
                    permissive = value[1] and permissive is not False
            first, last = [joined.count(" ", 0, at(starts)) for at in (min, max)] if starts else (None, None)
            found = [",".join(sorted(x)) for x in (base, base | labels)]
            return len(words), len(starts), first, last, *found, permissive, score

        def scan_all(texts: pa.Array) -> list[pa.Array]:
            rows = [scan(t.as_py() or "") for t in texts]
            columns = zip(*rows, strict=True) if rows else [[]] * len(RESULT)
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.bool_(), pa.float64()]
            return [pa.array(c, t) for c, t in zip(columns, types, strict=True)]

        return scan_all

    return add_columns(df, [text_col], RESULT, make)


def document_licences(spark, folder: str) -> DataFrame:
    """Licence evidence of every document, without the texts."""
    return scan_licences(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
