"""Quality rules for texts, applied as a cascade that stops at the first rule that rejects.

Each rule's cost and share of rejections are estimated on a sample, and the rules are put in
order of rejections per cost: a cheap rule that rejects much goes first, and a costly one only
sees what is left. The order changes the time taken, never the verdict.

Measures and rules are Spark SQL expressions. Words are runs of characters other than ASCII
white space.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlake.tables import freeze

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, in order."""
    return F.transform(F.array_remove(F.split(text, WHITE + "+"), ""), lambda word: F.xxhash64(word))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered(runs: Column) -> Column:
    """Sort the runs' hashes, keep the places of equal ones, add up the words they cover."""
    placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    same = lambda x, run, i: (F.get(x, i - 1)["run"] == run["run"]) | (F.get(x, i + 1)["run"] == run["run"])
    twice = _let(placed, lambda x: F.filter(x, lambda run, i: F.coalesce(same(x, run, i), F.lit(False))))
    places = F.array_sort(F.transform(twice, lambda run: run["at"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("sum"))
    add = lambda s, at: F.struct(at.alias("last"), (s["sum"] + F.least(at - s["last"], F.lit(WINDOW))).alias("sum"))
    return F.aggregate(places, start, add, lambda s: s["sum"])


def repeated_words(hashes: Column) -> Column:
    """Words in runs of eight words that occur at least twice, the first time included."""
    runs, length = hashes, 1
    while length < WINDOW:
        # Hashes of runs twice as long, from those of their halves.
        double = lambda x, n=length: F.zip_with(x, F.slice(x, n + 1, F.size(x)), lambda a, b: F.xxhash64(a, b))
        runs, length = _let(runs, _one(double)), 2 * length
    whole = _let(runs, lambda x: F.slice(x, 1, F.greatest(F.size(x) - (WINDOW - 1), F.lit(0))))
    return _let(whole, lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), _covered(x)).otherwise(0))


def _one(body):
    """``body`` as a function of one parameter, as higher-order functions ask for."""
    return lambda x: body(x)


def stutters(hashes: Column) -> Column:
    """Words equal to the word before them."""
    return _let(hashes, lambda x: F.size(F.filter(F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: a == b), lambda same: same)))


# What rules look at, from a text and the hashes of its words.
MEASURES = {
    "n_words": lambda text, hashes: F.size(hashes),
    "word_chars": lambda text, hashes: F.length(text) - F.regexp_count(text, F.lit(WHITE)),
    "n_symbols": lambda text, hashes: F.regexp_count(text, F.lit(SYMBOLS)),
    "n_capitals": lambda text, hashes: F.regexp_count(text, F.lit("[A-Z]")),
    "n_dup_lines": lambda text, hashes: repeated_lines(text),
    "n_stutters": lambda text, hashes: stutters(hashes),
    "n_repeat_words": lambda text, hashes: repeated_words(hashes),
}


@dataclass(frozen=True)
class Rule:
    """A named condition, on the measures of a text, under which it is rejected."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("word_length", lambda m: ~_share(m["word_chars"], m["n_words"]).between(2, 15)),
    Rule("symbols", lambda m: _share(m["n_symbols"], m["word_chars"]) > 0.05),
    Rule("capitals", lambda m: _share(m["n_capitals"], m["word_chars"]) > 0.3),
    Rule("stutter", lambda m: _share(m["n_stutters"], m["n_words"]) > 0.3),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] > 3) & (_share(m["n_dup_lines"] * 12, m["n_words"]) > 1)),
    Rule("repeated_words", lambda m: _share(m["n_repeat_words"], m["n_words"]) > 0.3),
)


class _Measures(Mapping):
    """Measures by name: columns that are there already, and else expressions."""

    def __init__(self, text: Column, hashes: Column, known: tuple[str, ...]):
        self.text, self.hashes, self.known = text, hashes, known

    def __getitem__(self, name: str) -> Column:
        return F.col(name) if name in self.known else MEASURES[name](self.text, self.hashes)

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self) -> int:
        return len(MEASURES)


def _prepared(docs: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(text, F.lit(""))
    return docs.withColumns({"_text": whole, "_hashes": word_hashes(whole)})


def _seconds(rows: DataFrame, rejects: Column) -> float:
    """Time of working out a condition on ``rows``; the first run only compiles it."""
    job, times = rows.agg(F.count_if(rejects)), []
    for _ in range(3):
        start = time.perf_counter()
        job.first()
        times.append(time.perf_counter() - start)
    return min(times[1:])


def order_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", rows: int = 2000, measures: tuple[str, ...] = ()
) -> list[Rule]:
    """Rules in order of rejections per second on a sample of about ``rows`` texts.

    A rule's time is that of a job over the sample, less that of a job without a rule. ``measures``
    are known beforehand and cost a rule nothing. Rules too fast to be told from an empty job count
    as equally fast.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    sample = _prepared(docs.select(F.col(text).alias("text")).sample(share, seed=5), "text")
    sample = freeze(_measured(sample, measures), "sample")
    found, rates, empty = _Measures(F.col("_text"), F.col("_hashes"), measures), {}, _seconds(sample, F.col("_text").isNull())
    for rule in rules:
        rejected = sample.agg(F.avg(rule.rejects(found).cast("int"))).first()[0] or 0.0
        rates[rule.name] = rejected / max(_seconds(sample, rule.rejects(found)) - empty, empty / 10)
    return sorted(rules, key=lambda rule: -rates[rule.name])


def _measured(rows: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    return rows.withColumns({m: MEASURES[m](F.col("_text"), F.col("_hashes")).cast("long") for m in measures}) if measures else rows


def judge(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", measures: tuple[str, ...] = ()
) -> DataFrame:
    """``docs`` with a column ``kept``: whether no rule rejects the text.

    ``measures`` names those of ``MEASURES`` to return as columns too; they are then worked out
    for every row, the others only as far as the cascade gets. Columns of ``docs`` with one of
    these names are replaced. A null text counts as empty.
    """
    rows = _measured(_prepared(docs, text), measures)
    found, verdict = _Measures(F.col("_text"), F.col("_hashes"), measures), F.lit(True)
    for rule in reversed(order_rules(docs, rules, text, measures=measures)):
        verdict = F.when(rule.rejects(found), False).otherwise(verdict)
    return rows.withColumn("kept", verdict).drop("_text", "_hashes")
