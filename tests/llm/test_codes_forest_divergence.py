"""Vector codes, groups of similar texts and the source audit against plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlake.llm import codes, divergence, forest, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t ", "one", "a b c", "a b c", "A  B\tC", "é ß Ω 中文 😀", "word " * 3000, "x" * 100_000]


@pytest.mark.parametrize("size", [3, 1 << 12, 1 << 27])
def test_products_of_large_numbers_are_exact(size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, (20, 16)), rng.integers(-size, size, (30, 16))
    assert (codes.exact_products(a, b) == a @ b.T).all()


def test_vector_codes_match_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.random()]) for _ in range(6)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(1000, None, 1), (1001, [1.0, None] * 3, 1), (1002, [float("nan")] * 6, 1), (1003, [float("inf")] * 6, 1), (1004, [1.0], 1), (1005, [1e300] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int").repartition(5)
    books = codes.fit(table, parts=3, entries=8, rounds=2, scale=10)

    whole = [[int(x * 10 // 1) for x in v] for _, v, _ in rows[:300]]
    plain = [[w[p : p + 2] for w in whole[:8]] for p in (0, 2, 4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda w, p: min((far(w[2 * p : 2 * p + 2], entry), i) for i, entry in enumerate(plain[p]))
    for _ in range(2):
        given = [[best(w, p)[1] for w in whole] for p in range(3)]
        for p in range(3):
            for i in set(given[p]):
                own = [w[2 * p : 2 * p + 2] for w, g in zip(whole, given[p], strict=True) if g == i]
                plain[p][i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    assert books.entries.tolist() == plain
    assert books.digest() == hashlib.sha256(",".join(str(x) for b in plain for e in b for x in e).encode()).hexdigest()
    found = {r["vec_id"]: r["f"] for r in table.select("vec_id", codes.encode("embedding", books).alias("f")).collect()}
    for i, w in enumerate(whole):
        parts = [best(w, p) for p in range(3)]
        assert found[i]["code"] == "".join(f"{entry:02x}" for _, entry in parts) and found[i]["error"] == sum(d for d, _ in parts)
    assert all(found[i]["code"] is None and found[i]["error"] is None for i in range(1000, 1006))


def test_codes_of_an_empty_table(spark):
    table = spark.createDataFrame([(1, None), (2, [])], "vec_id int, embedding array<float>")
    books = codes.fit(table)
    assert books.entries.size == 0
    assert [r["f"]["code"] for r in table.select(codes.encode("embedding", books).alias("f")).collect()] == [None, None]


def _groups(texts, size, least):
    """Smallest number reachable over similar texts, by comparing all pairs."""
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append(set(zip(*(found[i:] for i in range(size)), strict=False)) or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= least * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_similar_texts_match_all_pairs(spark):
    rng = random.Random(3)
    make = lambda n: rng.choices([f"w{i}" for i in range(500)], k=n)

    def changed(words, times):
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = f"n{rng.random()}"
        return " ".join(words)

    # Copies with about one change in forty words lie on both sides of the limit.
    bases = [make(rng.randint(20, 200)) for _ in range(40)]
    texts = ODD + [changed(b, rng.randint(0, max(1, len(b) // 25))) for b in bases for _ in range(6)]
    # A large group whose members resemble the first text more than each other.
    base = make(160)
    texts += [" ".join(base), *(changed(base, 4) for _ in range(250))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"size": F.lit("x"), "node": F.lit(1)})
    found = {r["doc_id"]: r for r in forest.near_duplicates(docs.repartition(4), shingle=4, least=80).collect()}
    sizes, group = _groups(texts, 4, 80)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_crowded_regions_are_settled(spark, monkeypatch):
    monkeypatch.setattr(forest, "REGION", 64)
    monkeypatch.setattr(forest, "SLICE", 100)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(120), 2):
            words[place] = f"n{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in forest.near_duplicates(docs, shingle=4).collect()}
    assert [found[i] for i in range(len(texts))] == _groups(texts, 4, 80)[1]


def test_similar_texts_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (7, None), (None, None)], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in forest.near_duplicates(docs).collect())
    assert found == [("5", 1, 5), ("5", 1, 5), ("7", 0, 7), ("None", 0, None), ("None", 1, 5)]
    assert forest.near_duplicates(docs.limit(0)).count() == 0


def test_pointers_are_sorted_like_strings():
    rng = random.Random(5)
    terms = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 70, 90]))).encode() for _ in range(3000)]
    terms += [b"x" * 500, b"x" * 501, b"x" * 500]
    ends = np.cumsum([len(t) for t in terms])
    order, run = divergence.sort_pointers(np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms], ends)
    assert [terms[i] for i in order] == sorted(terms)
    assert run.tolist() == (np.unique(sorted(terms), return_inverse=True)[1]).tolist()


def test_source_audit_matches_plain_counts(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["x", "y", "z", None]), " ".join(rng.choices("a B b é3中 c-d Ez".split(), k=rng.randint(0, 9)))) for _ in range(400)]
    rows += [("fr", "x", "rare"), ("fr", "y", None), ("en", "only", "")]
    rows += [(None, "x", text) for text in ODD]
    found = divergence.audit(spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1)), least_docs=30, top=2)

    counts, docs = Counter(), Counter()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts.update((lang or "", source or "", t) for t in terms)
        docs.update((lang or "", t) for t in set(terms))
    groups = {(lang or "", source or "") for lang, source, _ in rows}
    expected = set()
    for lang, source in groups:
        kept = [t for (at, t), n in docs.items() if at == lang and n >= 30]
        others = sorted(s for at, s in groups if at == lang)
        shares = {}
        for name, part in [*((s, [s]) for s in others), (None, others)]:
            own = {t: sum(counts[lang, s, t] for s in part) for t in kept}
            shares[name] = {t: 1 + 10**9 * (n + 5) // (sum(own.values()) + 5 * len(kept)) for t, n in own.items()}
        pairs = [(-sum(abs(shares[source][t] - shares[s][t]) for t in kept), s) for s in others if s != source]
        terms = [(shares[None][t] - shares[source][t], t) for t in kept if counts[lang, source, t] and shares[source][t] > shares[None][t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:2])):
            expected |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_source_audit_matches_sql(spark, small_dir):
    from conftest import assert_same, duck_for

    con = duck_for(small_dir)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert_same(queries.source_divergence(spark, small_dir), con, queries.SOURCE_DIVERGENCE_SQL)
