"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memberlake.llm import bpe, language, lines, ngrams, packing, quality, secrets, simhash, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _documents(spark, texts, **extra):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(value) for name, value in extra.items()})


ODD = [None, "", " \n\t ", "one", "a b c", "a b c", "é ß Ω 中文 😀", "word " * 3000, "x" * 5000, "A B C"]


def test_language_is_found_in_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "erg", "ein", "ü"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(60) for lang in parts]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    net = language.fit(docs.filter("doc_id < 30"))
    found = language.identify(docs.withColumn("lang_pred", F.lit("old")), net).filter("doc_id >= 30").collect()
    assert len(found) == 60 and all(r["lang"] == r["lang_pred"] and 0.5 < r["lang_score"] <= 1 for r in found)
    odd = language.identify(_documents(spark, ["12 34!", *ODD[:3]]), net).collect()
    assert {(r["lang_pred"], r["lang_score"]) for r in odd} == {("und", 0.0)}


def test_network_gradients_match_differences():
    net = language.train([("a", b"abc"), ("b", b"bca"), ("b", b"cab")], hidden=3, steps=1)
    for name in ("inputs", "states", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    codes, labels = np.frombuffer(b"abcbca", np.uint8).reshape(2, 3), np.array([0, 1])
    _, grads = language.gradients(net, codes, labels)
    for weights, grad in zip((net.inputs, net.states, net.out, net.bias), grads, strict=True):
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-2, -2e-2):
            weights[place] += step
            losses.append(language.gradients(net, codes, labels)[0])
        weights[place] += 1e-2
        assert grad[place] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02)


def test_probabilities_after_each_word_add_up_to_one(spark):
    docs = _documents(spark, ["a b a c A\tb", "b a  b", "", None, "a b a b zz", "q a b"])
    model = ngrams.fit(docs)
    assert (model.tokens, model.types) == (23, 6)
    for before in ("a", "b", "zz", "never"):
        total = 0.0
        for word in ("a", "b", "c", "zz", "q", "unknown", ""):
            token, previous, _ = next(ngrams.tokens(pa.array([f"{before} {word}"])))
            total += ngrams.score_tokens(model, token, previous)[0][1]
        assert total == pytest.approx(1)
    row = docs.filter("doc_id = 1").select(ngrams.score_of(model, "text").alias("x")).select("x.*").first()
    assert (row["n_tokens"], row["n_known"]) == (4, 4)
    counts = Counter("a b a c a b b a b a b a b zz q a b".split())
    words = [counts["b"], counts["a"], counts["b"], 6]
    assert row["base_score"] == pytest.approx(sum(math.log10((c + 0.5) / (23 + 3.5)) for c in words))
    assert ngrams.fit(docs.limit(0)).tokens == 0


def test_packing_gives_back_every_token_once(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = [*ODD, *["Hello, wörld's end. <|endoftext|> x" * i for i in range(1, 40)]]
    docs = _documents(spark, texts, sequence_id="clash")
    pieces = packing.pack(docs, path, size=256, block_tokens=5000).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(path)
    for doc_id, own in pieces.groupby("doc_id"):
        expected = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert b"".join(own.ids) == np.array(expected, "<u4").tobytes()
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(expected)).all()
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all()
        assert own.length.sum() <= 256 and own.length.sum().bit_count() == 1
    assert packing.pack(docs.limit(0), path).count() == 0


def test_encoding_needs_little_memory():
    encoder = packing.WordIds(f"{TOKENIZERS}/word_bpe_49k.json")
    texts = [" ".join(f"w{n:x}" for n in range(start, start + 1000)) for start in range(0, 400_000, 1000)]
    kept, size = packing.LEAN
    tracemalloc.start()
    try:
        for group in packing._groups(texts, size):
            encoder.encode(group, kept)
        assert tracemalloc.get_traced_memory()[1] < 32e6
    finally:
        tracemalloc.stop()


def test_released_workers_keep_no_tables():
    tracemalloc.start()
    try:
        words.release()
        before = tracemalloc.get_traced_memory()[0]
        assert words.powers(3).tolist() == [1, words._BASE, words._BASE**2 % 2**64]
        words.release()
        assert tracemalloc.get_traced_memory()[0] - before < 1e6
    finally:
        tracemalloc.stop()


def test_packing_mixes_the_sources_of_a_sorted_table(spark):
    rows = [(i, "some words of a text " * 20, "en", "abcd"[i // 500], 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartitionByRange(4, "source")
    pieces = packing.pack(docs, f"{TOKENIZERS}/word_bpe_49k.json", block_tokens=50_000).toPandas()
    pieces["source"] = pieces.doc_id // 500
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = held[held.sum(axis=1) == 2048]
    assert full.sum().sum() > 0.9 * pieces.length.sum()
    near = ((full / 2048 - 0.25).abs() < 0.15).all(axis=1)
    assert full.shape[1] == 4 and near.mean() > 0.8


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(30)]
    texts = [*ODD, *base, *(t + " " + rng.choice("xyz") for t in base for _ in range(12))]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(_documents(spark, texts, fingerprint=1)).collect()}
    prints = [simhash.text_fingerprint(t or "", 3) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(_documents(spark, []).limit(0)).count() == 0


def test_repeated_runs_of_lines_go(spark):
    passage = "The first line of it has six words more.\nThen a second line follows with many words too."
    texts = [f"Own words here. {passage}\nEnd of one.", f"Other start.\n\n{passage} Another end.", None, "", "Short.", "Short."]
    kept = {r["doc_id"]: r["text"] for r in lines.drop_repeated(_documents(spark, texts, runs_removed="clash")).collect()}
    assert kept == {0: texts[0], 1: "Other start.\n\nAnother end.", 2: None, 3: "", 4: "Short.", 5: "Short."}
    assert lines.drop_repeated(_documents(spark, ODD)).count() == len(ODD)


def test_passages_inside_unpunctuated_texts_go(spark):
    rng = random.Random(7)
    make = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]
    passages = [make(60) for _ in range(50)]
    texts = [" ".join([*make(70), *passage, *make(70)]) for passage in passages * 2]
    kept = {r["doc_id"]: r["text"] for r in lines.drop_repeated(_documents(spark, texts)).collect()}
    assert all(kept[i] == texts[i] for i in range(50))
    gone = []
    for i, passage in enumerate(passages, 50):
        left = set(kept[i].split())
        gone.append(sum(word not in left for word in passage))
        assert len(left) == 200 - gone[-1]
    assert min(gone) >= 10 and sum(gone) > 50 * 60 / 2


def test_secrets_match_plain_search(spark):
    rng = random.Random(3)
    parts = ["token", "=", ":", " ", "'", "APIKEY", "abcdef", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "😀", "\n", "secret"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)] + ODD
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in secrets.find_secrets(_documents(spark, texts, secrets=1)).collect():
        text = row["text"] or ""
        expected = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s) for s in row["secrets"] if s["kind"] != "random"] == sorted(expected)
    # Made up for this test: a string that looks like a key, and an identifier that is allowed.
    clean = secrets.redact(_documents(spark, ["see kJ8s9Dk2LmQ0xZ7vB3nT now", "id 123e4567-e89b-42d3-a456-426614174000"])).collect()
    assert {r["text"] for r in clean} == {"see [SECRET] now", "id 123e4567-e89b-42d3-a456-426614174000"}


def test_keys_at_the_end_of_paths_are_secrets(spark):
    # Made up for this test: keys in the forms that web addresses carry them in, and harmless paths.
    keys = ["invalid/hooks/services/T01AB2CD3/B04EF5GH6/aZ3k9QmX7vLp2RtY8wNc4JdS", "invalid/api/v1/keys/kJ8s9Dk2LmQ0xZ7vB3nT"]
    paths = ["usr/share/python3/dist-packages/numpy", "/news/world/2015/04/12/Quick-brown-fox-jumps-over-lazy-dogs", "a/b/" + "c1/" * 20000]
    found = {r["text"]: r["secrets"] for r in secrets.find_secrets(_documents(spark, keys + paths)).collect()}
    assert all([tuple(s) for s in found[key]] == [(0, 3, len(key), "random")] for key in keys)
    assert not any(found[path] for path in paths)


def test_quality_measures_match_plain_counts(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "#", "Dé "], k=rng.randint(0, 60))) for _ in range(200)] + ODD
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters")
    for row in quality.judge(_documents(spark, texts, kept="clash"), measures=names).collect():
        text = row["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        counts = Counter(runs)
        covered = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 8)}
        expected = (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)),
            len(covered), sum(a == b for a, b in zip(found, found[1:], strict=False)),
        )
        assert tuple(row[n] for n in names) == expected and isinstance(row["kept"], bool)


def test_automaton_encodes_like_the_library(spark):
    path, rng = f"{TOKENIZERS}/byte_bpe_50k.json", random.Random(5)
    texts = ["".join(rng.choices(["a", "the", " ", "  ", "\n", "'s", "1", "é", "<|endoftext|>", "!"], k=rng.randint(0, 40))) for _ in range(500)]
    texts += ODD
    tokenizer = Tokenizer.from_file(path)
    docs = _documents(spark, texts).select("text", bpe.encode("text", path).alias("ids"))
    for row in docs.select("text", "ids", bpe.decode("ids", path).alias("back")).collect():
        expected = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert bytes(row["ids"]) == np.array(expected, "<u4").tobytes() and row["back"] == (row["text"] or "")


def test_long_texts_with_many_secrets_take_seconds(spark):
    # Made up for this test: lists of checksums and one long run of characters that keys are written in.
    rng = random.Random(9)
    sums = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(30_000)]
    texts = ["\n".join(f"{s}  file{i}" for i, s in enumerate(sums)), "".join(rng.choices("ghijklmnopBCDEFGHIJK0123456789", k=1_000_000))]
    start = time.perf_counter()
    rows = secrets.redact(_documents(spark, texts)).collect()
    assert time.perf_counter() - start < 60
    assert {r["doc_id"]: (r["text"], r["secrets_removed"]) for r in rows} == {
        0: ("\n".join(f"[SECRET]  file{i}" for i in range(30_000)), 30_000), 1: ("[SECRET]", 1)
    }


def test_highest_entropy_of_long_strings(spark):
    rng = random.Random(10)
    values = ["".join(rng.choices("aaaaabcdefgh123", k=k)) for k in (0, 19, 20, 21, 63, 64, 65, 83, 84, 85, 200, 1000)]
    for value, found in spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.highest_entropy(F.col("v"))).collect():
        windows = [Counter(value[i : i + 20]) for i in range(len(value) - 19)]
        expected = max((-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows), default=0)
        assert found == pytest.approx(expected)


def test_random_strings_beside_and_inside_known_forms(spark):
    # Made up for this test: strings that look like keys, alone and as values of known forms.
    key, hexes = "kJ8s9Dk2LmQ0xZ7vB3nT", "0123456789abcdef" * 2
    text = f"{key} token={key} {hexes} {key} x{hexes}Zq9 {key}" + f" {key} secret: {key}" * 200
    found = [(s["start"], s["end"], s["kind"]) for s in secrets.find_secrets(_documents(spark, [text])).first()["secrets"]]
    known = [(m.start(), m.end(), "assign") for m in re.finditer(f"(token=|secret: ){key}", text)]
    known += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", text)]
    alone = [(m.start(), m.end(), "random") for m in re.finditer(key, text)]
    alone = [a for a in alone if not any(k[0] < a[1] and a[0] < k[1] for k in known)]
    assert found == sorted(known + alone)


def test_costly_rules_come_after_cheap_ones(spark):
    rng = random.Random(11)
    docs = _documents(spark, [" ".join(rng.choices(["some", "words", "of", "a", "text"], k=rng.choice([5, 600]))) for _ in range(1500)])
    short = lambda m: m["n_words"] < 20
    # Both reject the same texts, but one of them also compares all runs of words.
    costly = quality.Rule("costly", lambda m: (m["n_repeat_words"] >= 0) & short(m))
    cheap = quality.Rule("cheap", short)
    never = quality.Rule("never", lambda m: m["n_words"] < 0)
    for rules in ((costly, never, cheap), (cheap, costly, never)):
        assert [r.name for r in quality.order_rules(docs, rules)] == ["cheap", "costly", "never"]
