import math
import random
import re
from collections import Counter

import pytest
from corpus_rows import empty, frame, odd_texts

from starload.llm.language_id import fit_languages, identify_languages

#: Made-up languages: each has its own endings, and all share the stems.
ENDINGS = {"en": ["ing", "ed", "th"], "xx": ["ovic", "ska"], "yy": ["aa", "uu", "ioo"]}
STEMS = [a + b for a in "bdfgklmprst" for b in "aeiou"]


def sentence(lang: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(STEMS) + rng.choice(STEMS) + rng.choice(ENDINGS[lang]) for _ in range(rng.randint(3, 12)))


@pytest.fixture(scope="module")
def model(spark):
    langs = list(ENDINGS)
    docs = frame(spark, [sentence(langs[i % 3], i) for i in range(450)] + [None], langs=langs)
    return fit_languages(docs.unionByName(frame(spark, ["no language"], langs=(None,))))


def test_unseen_texts_are_recognised(spark, model):
    langs = list(ENDINGS)
    texts = [sentence(langs[i % 3], i + 9_000) for i in range(300)]
    got = identify_languages(frame(spark, texts, langs=langs), model).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in got) / len(got) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)


def test_unseen_word_backs_off_to_its_longest_known_letter_group(model):
    known = max((g for g in model.groups if g.startswith("^b")), key=len)
    marked = f"{known}¤$"
    places = [model.groups[p] for i in range(len(marked) - 3) if (p := marked[i : i + 4]) in model.groups]
    assert model.score_unseen(marked[1:-1]).tolist() == pytest.approx(model.group_scores[places].mean(axis=0).tolist())
    assert model.score_unseen("漢字").tolist() == model.group_scores[[model.groups["^"], model.groups["$"]]].mean(axis=0).tolist()


def test_odd_rows(spark, model):
    docs = frame(spark, [*odd_texts(), "123 !? _", "٣", "½ ² Ⅷ"])
    got = {r["text"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).collect()}
    assert len(got) == len(odd_texts()) + 3
    for text in (None, "", "123 !? _", "٣", "½ ² Ⅷ"):
        assert got[text] == ("und", 0.0)
    assert all(lang in ENDINGS for text, (lang, _) in got.items() if text and any(c.isalpha() for c in text))


def test_no_labelled_documents(spark):
    nothing = fit_languages(empty(spark))
    assert [r["lang_pred"] for r in identify_languages(frame(spark, ["a word"]), nothing).collect()] == ["und"]
    assert identify_languages(empty(spark), nothing).collect() == []


def test_rare_languages_are_learnt_from_a_small_sample(spark):
    common = frame(spark, [sentence("en", i) for i in range(3_000)])
    langs = ["xx", "yy"]
    rare = frame(spark, [sentence(langs[i % 2], i) for i in range(20)], first_id=5_000, langs=langs)
    model = fit_languages(common.unionByName(rare), sample_docs=30)
    assert (model.word_scores.max(axis=0) > model.word_scores.min(axis=0)).all()  # words of every language were counted
    texts = [sentence(langs[i % 2], i + 9_000) for i in range(100)]
    got = identify_languages(frame(spark, texts, langs=langs), model).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in got) >= 95


def plain_model(texts: list[tuple[str, str]]):
    """Counts of words and of letter groups by language, with half a count added to each, as log frequencies."""
    tables = []
    for groups in (False, True):
        counts = {}
        for lang, text in texts:
            for word in re.findall("[a-z]+", text):
                marked = f"^{word}$"
                parts = [marked[i : i + n] for n in range(1, 5) for i in range(len(marked) - n + 1)] if groups else [word]
                for part in parts:
                    counts.setdefault(part, Counter())[lang] += 1
        total = {x: sum(c[x] + 0.5 for c in counts.values()) for x in ENDINGS}
        tables.append({part: {x: math.log((c[x] + 0.5) / total[x]) for x in ENDINGS} for part, c in counts.items()})
    return tables


def test_scores_equal_those_of_plain_counting(spark):
    langs = list(ENDINGS)
    taught = [(langs[i % 3], sentence(langs[i % 3], i)) for i in range(90)]
    words, groups = plain_model(taught)
    model = fit_languages(frame(spark, [t for _, t in taught], langs=langs), max_entries=10**6)
    texts = [f"{sentence(langs[i % 3], i + 500)} {sentence(langs[i % 2], i + 900)[:9]} qqzx" for i in range(80)]
    for r in identify_languages(frame(spark, texts), model).collect():
        score = dict.fromkeys(langs, 0.0)
        for word in re.findall("[a-z]+", r["text"]):
            found = [words[word]] if word in words else []
            for n in range(4, 0, -1):
                marked = f"^{word}$"
                found = found or [groups[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in groups]
            for x in langs:
                score[x] += sum(f[x] for f in found) / len(found)
        best = max(score, key=score.get)
        assert r["lang_pred"] == best
        assert r["score"] == pytest.approx(1 / sum(math.exp(s - score[best]) for s in score.values()))
