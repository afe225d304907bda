import hashlib
import itertools
import random
import re

import pytest

from starload.llm import conversation_repair
from starload.llm.conversation_repair import Edit, comes_first, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, score string"
NOTHING = hashlib.sha256(b"").hexdigest()


def faults(rows):
    """Each row's first fault, by the rules as stated."""
    seen = set()
    for _, role, text in rows:
        end = text.rstrip("\x20\t\n\v\f\r")
        yield "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))


def cheapest_repair(rows):
    """Try every sequence of edits with up to two inserted turns in a place."""
    found = list(faults(rows))
    best = None
    inserts = [()] + [(r,) for r in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    choices = [[*([("D", None)]), *([("K", r)] + [("R", x) for x in ("user", "assistant") if x != r] if f not in ("blank", "duplicate") else [])]
               for (_, r, _), f in zip(rows, found, strict=True)]
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost, audit, lines = 0, "", []
            for i, more in enumerate(added):
                cost += 5 * len(more)
                audit += "I" * len(more)
                lines += [(r, "") for r in more]
                if i < len(rows):
                    letter, role = edits[i]
                    audit += letter
                    cost += {"D": 2, "K": 0, "R": 1}[letter] + (5 if letter != "D" and found[i] == "truncated" else 0)
                    lines += [(role, rows[i][2])] if letter != "D" else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return best


def made_up_rows(seed: int):
    """A made-up conversation of a few rows with faults of all kinds."""
    rng = random.Random(seed)
    return [
        (i, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(["Hi.", "Well? ", "cut", " \t", f"No {i}!", f"So {i}."]))
        for i in range(rng.randint(1, 4))
    ]


def test_repairs_equal_those_of_an_exhaustive_search(spark):
    talks = {i: made_up_rows(i) for i in range(60)}
    rows = [(i, turn, role, text, "x") for i, said in talks.items() for turn, role, text in said]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    for i, said in talks.items():
        assert (got[i]["cost"], got[i]["audit"], got[i]["repaired_sha256"]) == cheapest_repair(said), said
        count = list(faults(said)).count
        assert (got[i]["blank"], got[i]["duplicate"], got[i]["truncated"]) == (count("blank"), count("duplicate"), count("truncated"))
        roles = [r[:1] for _, r, _ in said]
        assert got[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))


def test_settling_early_changes_nothing(monkeypatch):
    said = [row for seed in range(60) for row in made_up_rows(seed)]
    rows = [(*row, fault) for row, fault in zip(said, faults(said), strict=True)]
    whole = conversation_repair.check_conversation(rows)
    monkeypatch.setattr(conversation_repair, "SETTLE_ROWS", 3)
    assert conversation_repair.check_conversation(rows) == whole


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7])
def test_audits_compare_like_strings_whatever_their_hashes(monkeypatch, modulus):
    monkeypatch.setattr(conversation_repair, "MODULUS", modulus)  # a small one makes hashes collide all the time
    rng, nodes = random.Random(1), [Edit()]
    for _ in range(400):
        nodes.append(Edit(rng.choice("DIK"), rng.choice(nodes[-20:])))
    for _ in range(3_000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert comes_first(a, b) == (a.letters() < b.letters())


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, "x"), (1, 3, "user", "Yes.", "x"), (1, 3, "user", "Yes.", "x"), (1, 7, "assistant", "Ok.", "x"),
        (None, 0, "user", "é" * 50_000 + ".", "x"), (None, 1, "assistant", "Ok.", "x"), (3, None, "assistant", "", None),
    ]
    messages = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(messages, silent).collect()}
    assert got[1][:7] == (3, 1, 1, 0, 2, 4, "DKDK")
    assert got[None][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[3] == (0, 1, 0, 0, 0, 2, "D", NOTHING)
    assert got[9] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    assert len(got) == 4
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation(spark):
    said = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('No ', id, '.') text")
    (row,) = repair_conversations(said).collect()
    assert row["cost"] == 0 and row["audit"] == "K" * 30_000
