"""Suggested recodes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from memberlake.operators import spelling
from memberlake.plans import source
from memberlake.plans.source import read_source

COLUMNS = ["consultant", "instructor", "modality", "referral"]


def _one_error_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    if len(a) != len(b) or a == b:
        return False
    places = [i for i in range(len(a)) if a[i] != b[i]]
    swapped = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
    return len(places) == 1 or swapped


def _all_pairs(rows, columns) -> set[tuple]:
    found = set()
    for name in columns:
        counts = Counter(r[name] for r in rows if r[name] not in (None, "", "-"))
        for value, n in counts.items():
            near = [(-m, other) for other, m in counts.items() if m > n and _one_error_apart(value, other)]
            if near:
                best = min(near)
                found.add((name, value, n, best[1], -best[0]))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_all_pairs_on_the_source(spark, tiny_dir, small_dir, odd_dir, folder):
    tables = {"sf0.001": tiny_dir, "sf0.01": small_dir, "odd": odd_dir}[folder]
    found = source.misspelt_value_recodes(spark, tables).collect()
    expected = _all_pairs(read_source(spark, tables).select(*COLUMNS).collect(), COLUMNS)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_equals_all_pairs_on_close_values(spark):
    """Short values of few characters meet in every way, swaps and moved characters included."""
    rng = random.Random(5)
    values = ["".join(rng.choice("AÇ😀-") for _ in range(rng.randint(0, 5))) for _ in range(1500)]
    rows = [{"name": rng.choice([None, v, v])} for v in values]
    table = spark.createDataFrame(rows, "name string")
    found = spelling.misspelt_values(table, ["name"]).collect()
    expected = _all_pairs(rows, ["name"])
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_very_long_values_and_no_values(spark):
    long = "PROFESSORA " * 30_000
    rows = [(long,), (long,), (long[:70_000] + "X" + long[70_000:],), (long[:-2] + "  ",)]
    found = spelling.misspelt_values(spark.createDataFrame(rows, "name string"), ["name"]).collect()
    assert sorted((len(r["value"]), len(r["suggestion"]), r["suggestion_rows"]) for r in found) == [
        (len(long), len(long), 2), (len(long) + 1, len(long), 2)
    ]
    assert spelling.misspelt_values(spark.createDataFrame([(None,), ("-",), ("",)], "name string"), ["name"]).count() == 0
