"""Removal of repeated passages: what goes, what stays, and that the table's layout does not matter."""

from __future__ import annotations

import random

import pytest

from memberlake.llm import lines


def _texts():
    """Texts of made-up words with passages that several of them share, and the words of each passage."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    passages = [[word() for _ in range(60)] for _ in range(12)]
    texts = []
    for i in range(150):
        parts = []
        for passage in rng.sample(passages, rng.randint(0, 3)):
            parts += [[word() for _ in range(rng.randint(5, 80))], passage]
        if i % 10 == 9:  # a passage twice in one text
            parts += [passages[i % 12], [word() for _ in range(30)], passages[i % 12]]
        texts.append(rng.choice([" ", "\n", ". "]).join(" ".join(p) for p in parts))
    return texts + texts[:5] + [None, "", " \n"], passages


def test_repeated_passages_go_and_nothing_else(spark):
    texts, passages = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = {r["doc_id"]: r for r in lines.drop_repeated(docs.repartition(3)).collect()}
    shared, seen = {w: n for n, p in enumerate(passages) for w in p}, set()
    for i, text in enumerate(texts[:150]):
        before, after = (text.replace(".", "").split(), kept[i]["text"].replace(".", "").split())
        gone = [w for w in set(before) if before.count(w) > after.count(w)]
        assert all(w in shared for w in gone)
        for n in {shared[w] for w in before if w in shared}:
            times = before.count(passages[n][30]) - (n not in seen)
            lost = sum(before.count(w) - after.count(w) for w in passages[n])
            assert lost <= 60 * times and (lost >= 20 * times)
            seen.add(n)
    assert all(not (kept[150 + i]["text"] or "").split() for i in range(5) if len((texts[i] or "").split()) > 40)
    assert [kept[i]["text"] for i in (155, 156, 157)] == [None, "", " \n"]


@pytest.mark.parametrize(("files", "rows"), [(1, 10_000), (7, 10_000), (3, 5)])
def test_layout_does_not_matter(spark, monkeypatch, files, rows):
    texts, _ = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = {tuple(r) for r in lines.drop_repeated(docs.coalesce(1)).collect()}
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        found = {tuple(r) for r in lines.drop_repeated(docs.orderBy("text").repartition(files)).collect()}
    finally:
        spark.conf.set(key, before)
    assert found == expected


def test_repeated_rows_count_as_one_document(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id int, text string")
    found = sorted((str(r["doc_id"]), len(r["text"].split()), r["runs_removed"] > 0) for r in lines.drop_repeated(docs).collect())
    # Missing numbers come first in order, so that row keeps its text.
    assert found == [("1", 0, True), ("1", 0, True), ("2", 0, True), ("None", 40, False)]
