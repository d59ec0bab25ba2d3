"""Secrets in texts: known forms, and strings whose characters look random.

Candidate strings are runs of characters that keys are written in, with letters and digits. A
window slides over each one, and its Shannon entropy is kept up to date from the counts of the
character that enters and the one that leaves. A candidate is reported if a window's entropy
reaches the threshold of its character class and no allow-list pattern matches it.

All of it is built from Spark SQL functions. Places are code points, ends exclusive. The time taken
grows in proportion to a text's length and its number of secrets: looking up a character by its
place walks through the string, and adding to an array copies it, so both are done in short pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A known form: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``sign`` matches any text that can hold one, and costs less to look for.
    """

    kind: str
    pattern: str
    group: int
    least: int
    sign: str


FORMS = (
    Form(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6, r"(?i)(?:passw|secret|token|api_?key)",
    ),
    Form("access", r"AKIA[A-Z0-9]{16,}", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Form("hex", r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
)

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character classes, tried in this order, with the entropy in bits that a window must reach.
CLASSES = ((r"^[0-9a-fA-F-]+$", 2.9), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
# Strings that look random and are harmless: version-4 identifiers, paths and placeholders. A path
# starts with two lower-case parts, and all behind them are words and numbers set apart, since a
# key can stand at the end of one.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?(?:[a-z_-]+[0-9]{0,4}/){2}(?:[/_-]|(?:[A-Z]?[a-z]+[0-9]{0,4}|[0-9]+)(?![A-Za-z0-9]))*+$",
    r"(?i)example|placeholder|x{8}|0{12}",
)


# Items of an array that are worked on together, and characters of a text or a candidate.
ITEMS, CHARACTERS, PIECE = 128, 4096, 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, beginning with ``start``."""
    none = F.slice(F.array(start), 1, 0)

    def add(done: Column, item: Column) -> Column:
        new = step(done["state"], item)
        return _let(new, lambda state: F.struct(state.alias("state"), F.array_append(done["out"], state).alias("out")))

    def part(done: Column, some: Column) -> Column:
        inner = F.aggregate(some, F.struct(done["state"].alias("state"), none.alias("out")), add)
        return _let(inner, lambda x: F.struct(x["state"].alias("state"), F.array_append(done["out"], x["out"]).alias("out")))

    def parts(x: Column) -> Column:
        last = F.floor(F.greatest(F.size(x) - 1, F.lit(0)) / ITEMS).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(x, i * ITEMS + 1, ITEMS))

    begin = F.struct(start.alias("state"), F.slice(F.array(none), 1, 0).alias("out"))
    return F.aggregate(_let(items, parts), begin, part, lambda done: F.flatten(done["out"]))


def _matches(text: Column, pattern: str) -> Column:
    """Places and texts of a pattern's matches, counted up from the pieces between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column) -> Column:
        sizes = F.zip_with(
            values, F.slice(F.split(text, pattern, -1), 1, F.size(values)), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))
        )

        def step(last: Column, item: Column) -> Column:
            start = last["end"] + item["gap"]
            return F.struct(start.alias("start"), (start + item["size"]).alias("end"))

        spans = _running(sizes, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")), step)
        return F.zip_with(spans, values, lambda s, m: F.struct(s["start"].alias("start"), s["end"].alias("end"), m.alias("value")))

    return _let(found, placed)


def _none() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")


def _spans(matches: Column, rank: int, kind: str) -> Column:
    return F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def _count(window: Column, character: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, character, F.lit("")))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row.

    The value is cut into pieces that share all but one character of a window. 0 if it is shorter.
    """
    pieces = f"(?s)(?=(.{{{window},{PIECE + window - 1}}})).{{1,{PIECE}}}"
    highest = F.array_max(F.transform(F.regexp_extract_all(value, F.lit(pieces), F.lit(1)), lambda piece: _highest(piece, window)))
    return F.coalesce(highest, F.lit(0.0))


def _highest(value: Column, window: int) -> Column:
    start = F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("top"))

    def slide(state: Column, at: Column) -> Column:
        full = at > window
        held = F.substring(value, F.greatest(at - window, F.lit(1)), F.least(at - 1, F.lit(window)))
        enters, leaves = F.substring(value, at, F.lit(1)), F.substring(held, 1, 1)
        gone = _count(held, leaves)
        there = _count(held, enters) - F.when(full & (enters == leaves), 1).otherwise(0)
        less = F.when(full, _weight(gone) - _weight(gone - 1)).otherwise(0.0)
        weight = state["weight"] - less + _weight(there + 1) - _weight(there)
        bits = F.when(at >= window, F.lit(window) * F.log2(F.lit(window)) - weight).otherwise(0.0) / window
        return F.struct(weight.alias("weight"), F.greatest(state["top"], bits).alias("top"))

    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, slide, lambda state: state["top"])


def _looks_random(value: Column) -> Column:
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(value.rlike(pattern), bits).otherwise(threshold)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(highest_entropy(value) >= threshold)


def _long_enough(form: Form):
    return lambda m: F.length(F.regexp_extract(m["value"], form.pattern, form.group)) >= form.least


def secret_spans(text: str | Column) -> Column:
    """Spans of all secrets in a text, by start, then kind: structs of start, rank, end, kind.

    Kinds are those of ``FORMS``, then ``random`` for strings found by their entropy, which are
    left out where they overlap a known form. A null text has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    known = []
    for rank, form in enumerate(FORMS):
        found = F.filter(_matches(text, form.pattern), _long_enough(form))
        known.append(F.when(text.rlike(form.sign), _spans(found, rank, form.kind)).otherwise(_none()))
    known = F.concat(*known)
    random = F.filter(_matches(text, CANDIDATE), lambda m: _looks_random(m["value"]))
    random = F.when(text.rlike(CANDIDATE), _spans(random, len(FORMS), "random")).otherwise(_none())
    return _let(known, lambda old: F.when(F.size(old) == 0, random).otherwise(_let(random, lambda new: _merged(old, new))))


def _merged(known: Column, random: Column) -> Column:
    """All known spans, and the random ones that touch none of them, in order."""

    def apart(spans: Column) -> Column:
        is_known = lambda span: span["rank"] < len(FORMS)
        # How far the known spans up to here reach, and where the next known one starts.
        reach = _running(spans, F.lit(0), lambda far, span: F.when(is_known(span), F.greatest(far, span["end"])).otherwise(far))
        ahead = _running(F.reverse(spans), F.lit(2**31 - 1), lambda next, span: F.when(is_known(span), span["start"]).otherwise(next))
        marked = F.zip_with(spans, F.arrays_zip(reach.alias("reach"), F.reverse(ahead).alias("next")), lambda span, x: F.struct(span.alias("span"), x.alias("x")))
        free = lambda m: is_known(m["span"]) | ((m["x"]["reach"] <= m["span"]["start"]) & (m["x"]["next"] >= m["span"]["end"]))
        return F.transform(F.filter(marked, free), lambda m: m["span"])

    return F.when(F.size(random) == 0, F.array_sort(known)).otherwise(_let(F.array_sort(F.concat(known, random)), apart))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets`` of the spans found, in place of one of that name."""
    return docs.withColumn("secrets", secret_spans(text))


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``, and their number in
    ``secrets_removed`` (in place of a column of that name). All rows and other columns stay."""
    found, old = find_secrets(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text"), F.col("_text")

    def clean(part: Column, i: Column) -> Column:
        """A piece of the text without what spans cover there; a mark stands where a span starts."""
        base = i * CHARACTERS
        inside = F.filter("secrets", lambda s: (s["end"] > base) & (s["start"] < base + CHARACTERS))

        def cut(state: Column, span: Column) -> Column:
            start = span["start"] - base
            before = F.substring(part, state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
            new = F.when(start >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], span["end"] - base).alias("at"), new.alias("out"))

        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(inside, begin, cut, lambda state: F.concat(state["out"], F.substring(part, state["at"] + 1, F.lit(CHARACTERS))))

    pieces = F.regexp_extract_all(old, F.lit(f"(?s).{{1,{CHARACTERS}}}"), F.lit(0))
    clean = F.when(F.size("secrets") > 0, F.array_join(F.transform(pieces, clean), "")).otherwise(old)
    kept = [c for c in docs.columns if c.lower() != "secrets_removed"]
    columns = [(clean if c == text else F.col("_row").getField(c)).alias(c) for c in kept]
    return found.select(*columns, F.size("secrets").alias("secrets_removed"))
