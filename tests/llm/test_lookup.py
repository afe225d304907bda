"""Joins and components with keys that have more rows than one task takes."""

import random

import pytest

from starload.llm import lookup
from starload.llm.graph import connected_components


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(lookup, "PART_ROWS", 5)


def test_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(k, n) for k in (1, 2, 3, None, 5) for n in range(40 if k == 2 else 4)], "k int, n int")
    rows = rows.unionByName(rows.filter("n = 0"))  # repeated rows
    table = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (5, None)], "k int, name string")
    assert sorted(lookup.look_up(rows, table, "k").collect(), key=repr) == sorted(rows.join(table, "k").collect(), key=repr)
    assert lookup.look_up(rows.limit(0), table, "k").isEmpty()


def test_components_with_large_stars(spark):
    chance = random.Random(3)
    links = [(500, n) for n in range(300, 400)] + [(0, n) for n in range(400, 480)] + [(500, 499)]
    links += [(chance.randrange(100, 200), chance.randrange(100, 200)) for _ in range(60)]
    chance.shuffle(links)
    names = {n: n for link in links for n in link}
    for _ in names:
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    alone = {n for n in names if all(a == b for a, b in links if n in (a, b))}
    assert found == {n: c for n, c in names.items() if n not in alone}
