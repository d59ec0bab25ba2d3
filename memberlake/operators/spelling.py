"""Typed values that are one typing error away from a more common value.

Comparing all pairs of values would not scale, so every value is entered under what is left of it
when one character is missing, and under its forms with two neighbouring characters in a fixed
order. Values that meet under one form are one error apart, so the most frequent of them can be read
off the form without looking at pairs. Forms are entered as hashes that follow from running sums over
the value; the work is therefore in proportion to a value's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlake.operators.ranking import with_row_number
from memberlake.schema import PLACEHOLDER

# Multipliers of the two 64-bit hashes of a form; any two odd numbers serve.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# How a value relates to the others under a form: all alike, or the shorter or a longer one.
ALIKE, SHORTER, LONGER = 0, 1, 2

# Forms handed back to Spark at once.
BATCH = 100_000

FORMS = "column_name string, place long, rows long, role int, error int, position long, length long, hash_1 long, hash_2 long"


def _hashes(codes: np.ndarray, multiplier: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a value, of the value without each character, and with each pair of neighbours in order."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), multiplier, np.uint64)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(codes * powers[:-1], dtype=np.uint64)]
    shift = np.uint64(pow(multiplier, -1, 1 << 64))
    without = sums[:-1] + (sums[-1] - sums[1:]) * shift
    left, right = codes[:-1], codes[1:]
    ordered = sums[-1] + np.where(left > right, (right - left) * (powers[:-2] - powers[1:-1]), np.uint64(0))
    return sums[-1:], without, ordered


def _forms(value: str) -> np.ndarray:
    """Columns role, error, position, length and both hashes of every form of a value."""
    codes = np.frombuffer(value.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    whole, without, ordered = zip(*(_hashes(codes, m) for m in MULTIPLIERS))
    n, places = len(codes), np.arange(len(codes))

    def form(role: int, error: int, position: np.ndarray, length: int, hashes: tuple) -> np.ndarray:
        given = np.broadcast_arrays(role, error, position, length, *[h.view(np.int64) for h in hashes])
        return np.stack(given, 1).astype(np.int64)

    return np.concatenate([
        form(ALIKE, 0, places, n, without),
        form(SHORTER, 1, np.zeros(1, np.int64), n, whole),
        form(LONGER, 1, np.zeros(n, np.int64), n - 1, without),
        form(ALIKE, 2, places[:-1], n, ordered),
    ])


def _entries(rows: list, forms: list[np.ndarray]) -> pd.DataFrame:
    counts = [len(f) for f in forms]
    names = ["column_name", "place", "rows"]
    known = {name: np.repeat(np.array([getattr(r, name) for r in rows]), counts) for name in names}
    found = pd.DataFrame(np.concatenate(forms), columns=["role", "error", "position", "length", "hash_1", "hash_2"])
    return pd.DataFrame(known).join(found.astype({"role": "int32", "error": "int32"}))


def _enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every value's forms, in tables of about BATCH forms."""
    for batch in batches:
        rows, forms, size = [], [], 0
        for row in batch.itertuples(index=False):
            rows.append(row)
            forms.append(_forms(row.value))
            size += len(forms[-1])
            if size >= BATCH:
                yield _entries(rows, forms)
                rows, forms, size = [], [], 0
        if rows:
            yield _entries(rows, forms)


def misspelt_values(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, values one typing error away from a value with more rows, and the most frequent such value.

    An error is one character inserted, deleted or replaced, or two neighbours swapped; characters are
    code points. Ties go to the smallest text. Nulls, empty text and the placeholder take no part.
    Two different forms get equal hashes with a probability of about 1 in 2**128 for each pair.
    """
    typed = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    stated = raw.select(F.inline(typed)).where(F.col("value").isNotNull() & ~F.col("value").isin("", PLACEHOLDER))
    counts = stated.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    # The place in this order stands for a value; of several, the lowest place is the one to suggest.
    order = [F.col("rows").desc(), F.col("value").asc(), F.col("column_name").asc()]
    values = with_row_number(counts, order, "place", "bigint").select("place", "column_name", "value", "rows")
    # A form's values differ in one character, so it has no more of them than there are characters and positions.
    form = Window.partitionBy("column_name", "error", "position", "length", "hash_1", "hash_2")

    def best(role: int) -> Column:
        return F.min(F.when(F.col("role") == role, F.struct("place", "rows"))).over(form)

    other = F.when(F.col("role") == SHORTER, best(LONGER)).when(F.col("role") == LONGER, best(SHORTER)).otherwise(best(ALIKE))
    met = values.mapInPandas(_enter, FORMS).withColumn("other", other).where("other.rows > rows")
    found = met.groupBy("place").agg(F.min("other.place").alias("suggested"))
    suggestions = values.select(
        F.col("place").alias("suggested"), F.col("value").alias("suggestion"), F.col("rows").alias("suggestion_rows")
    )
    return (
        values.join(found, "place").join(suggestions, "suggested")
        .select("column_name", "value", "rows", "suggestion", "suggestion_rows")
    )
