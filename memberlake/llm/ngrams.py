"""Interpolated modified Kneser-Ney language model over word pairs.

Spark counts the pairs. Each range of hash values becomes sorted arrays in shared storage,
which workers memory-map: one array of pair hashes with counts, one of contexts with what
follows them, one of words with the number of distinct words before them. Texts are scored
by binary search, with the searches of a block sorted so that they walk through the arrays.

Words are runs of characters other than ASCII white space, A to Z in lower case. Every text
ends with an end mark, which counts as a token; its first word follows a start mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlake.llm import arrays, words
from memberlake.tables import scratch_path

START, END = np.uint64(1), np.uint64(2)

# Tokens whose pairs a task brings together before it hands them on.
GATHER = 3_000_000
# Bytes of text for each range of hash values.
RANGE_BYTES = 16 << 20

_PARTS = "part int, first binary, second binary, times binary, ones long, twos long, threes long, fours long"
_TOTALS = "tokens long, types long, contexts long, ones long, twos long, threes long, fours long, pair_ones long, pair_twos long, pair_threes long, pair_fours long"


@dataclass
class Model:
    """Where the arrays lie, into how many ranges they are cut (a power of two), and totals.

    ``pair_discounts`` and ``word_discounts`` are taken off counts of 1, 2 and 3 or more;
    ``held_back`` is what the latter come to over all words.
    """

    folder: str
    bits: int
    tokens: int
    types: int
    contexts: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    held_back: float


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: token hashes, the hashes before them, and the texts' offsets."""
    for data, offsets in words.blocks(texts):
        data = words.LOWER[data]
        starts, ends, before = words.spans(words.WHITE[data], offsets)
        bounds = before + np.arange(len(before))
        token = np.full(bounds[-1], END)
        inside = np.ones(len(token), bool)
        inside[bounds[1:] - 1] = False
        token[inside] = words.hashes(data, starts, ends)
        previous = np.empty_like(token)
        previous[1:] = token[:-1]
        previous[bounds[:-1]] = START
        yield token, previous, bounds


def _part(value: np.ndarray, bits: int) -> np.ndarray:
    return (value >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(value), np.int64)


def _pair_key(previous: np.ndarray, token: np.ndarray, bits: int) -> np.ndarray:
    """A pair's hash, whose first bits are those of the word before."""
    both = words.mix(previous * np.uint64(0x9FB21C651E98DF25) + token)
    return (previous >> np.uint64(64 - bits) << np.uint64(64 - bits)) | (both >> np.uint64(bits)) if bits else both


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by key and add up the values of equal keys; also the place of each key's first row."""
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    added = [np.add.reduceat(v[order], heads, dtype=v.dtype) if len(heads) else v[:0] for v in values]
    return keys[heads], order[heads], *added


def _compact(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max()))) if counts.size else counts


def _rows(part: np.ndarray, first, second, times, extra=(0, 0, 0, 0)) -> pa.RecordBatch:
    """One row for each part that occurs; ``part`` is sorted."""
    parts, heads = np.unique(part, return_index=True)
    bounds = [*heads.tolist(), len(part)]
    cut = lambda v: pa.array([v[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
    counts = [pa.array([x] + [0] * (len(parts) - 1) if len(parts) else [], pa.int64()) for x in extra]
    names = ["part", "first", "second", "times", "ones", "twos", "threes", "fours"]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), cut(first), cut(second), cut(times), *counts], names)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _count_pairs(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            token, previous = (np.concatenate(x) for x in zip(*held, strict=True))
            _, place, times = _sums(_pair_key(previous, token, bits), np.ones(len(token), np.uint64))
            previous, token = previous[place], token[place]
            return _rows(_part(previous, bits), previous, token, times)

        for batch in batches:
            for token, previous, _ in tokens(batch.column(0)):
                held.append((token, previous))
                size += len(token)
                if size >= GATHER:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    return count


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _store_pairs(folder: str, bits: int):
    def store(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        previous, token = _joined(table, "first", np.uint64), _joined(table, "second", np.uint64)
        keys, place, times = _sums(_pair_key(previous, token, bits), _joined(table, "times", np.uint64))
        previous, token = previous[place], token[place]
        arrays.save(f"{folder}/pair-{part}.npy", keys)
        arrays.save(f"{folder}/pair-times-{part}.npy", _compact(times))
        kinds = [times, *((times == n).astype(np.uint64) for n in (1, 2)), (times > 2).astype(np.uint64)]
        context, _, *stats = _sums(previous, *kinds)
        arrays.save(f"{folder}/context-{part}.npy", context)
        arrays.save(f"{folder}/context-stats-{part}.npy", _compact(np.stack(stats, axis=1)))
        word, _, seen, before = _sums(token, times, np.ones(len(token), np.uint64))
        return pa.Table.from_batches([_rows(_part(word, bits), word, before, seen, _count_of_counts(times))])

    return store


def _store_words(folder: str):
    def store(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        word, _, before, seen = _sums(
            _joined(table, "first", np.uint64), _joined(table, "second", np.uint64), _joined(table, "times", np.uint64)
        )
        arrays.save(f"{folder}/word-{part}.npy", word)
        arrays.save(f"{folder}/word-stats-{part}.npy", _compact(np.stack([before, seen], axis=1)))
        pairs = [sum(table[c].to_pylist()) for c in ("ones", "twos", "threes", "fours")]
        totals = [int(seen.sum(dtype=np.int64)), len(word), int(before.sum(dtype=np.int64)), *_count_of_counts(before), *pairs]
        names = [x.split()[0] for x in _TOTALS.split(", ")]
        return pa.table({n: pa.array([x], pa.int64()) for n, x in zip(names, totals, strict=True)})

    return store


def _discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts; where a count is missing, plain fractions."""
    if not (ones and twos and threes and fours):
        return 0.5, 0.75, 0.9
    y = ones / (ones + 2 * twos)
    found = 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes
    return tuple(min(max(x, 0.05), most) for x, most in zip(found, (0.95, 1.95, 2.95), strict=True))


def fit(docs: DataFrame, text: str = "text", range_bytes: int = RANGE_BYTES) -> Model:
    """Count all texts of ``docs`` and store the model below the session's checkpoint folder.

    Null texts count as empty. The number of hash ranges follows the bytes of text, so that
    each is built in bounded memory.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(max(1, size / range_bytes)))))
    folder = scratch_path(docs.sparkSession, "ngrams")
    pairs = texts.mapInArrow(_count_pairs(bits), _PARTS)
    found = pairs.groupBy("part").applyInArrow(_store_pairs(folder, bits), _PARTS)
    totals = found.groupBy("part").applyInArrow(_store_words(folder), _TOTALS)
    t = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals.columns]).first()
    pair = _discounts(t["pair_ones"], t["pair_twos"], t["pair_threes"], t["pair_fours"])
    word = _discounts(t["ones"], t["twos"], t["threes"], t["fours"])
    more = t["types"] - t["ones"] - t["twos"]
    held_back = word[0] * t["ones"] + word[1] * t["twos"] + word[2] * more
    return Model(folder, bits, t["tokens"], t["types"], t["contexts"], pair, word, held_back)


def _search(model: Model, name: str, values: str, keys: np.ndarray, width: int) -> np.ndarray:
    """Stored values of sorted ``keys``; zeros for those that are not there."""
    found = np.zeros((len(keys), width), np.int64)
    parts, heads = np.unique(_part(keys, model.bits), return_index=True)
    for part, a, b in zip(parts, heads, [*heads[1:], len(keys)], strict=True):
        stored = arrays.load(f"{model.folder}/{name}-{part}.npy")
        if len(stored):
            place = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = stored[place] == keys[a:b]
            found[a:b][hit] = arrays.load(f"{model.folder}/{values}-{part}.npy")[place[hit]].reshape(-1, width)
    return found


def score_tokens(model: Model, token: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability after the one before it, and its count in the model's texts."""
    take = lambda counts, d: np.where(counts > 0, np.choose(np.minimum(counts, 3), (0.0, *d)), 0.0)
    distinct, which = np.unique(np.concatenate([token, previous]), return_inverse=True)
    here, there = which[: len(token)], which[len(token) :]

    before, seen = _search(model, "word", "word-stats", distinct, 2).T
    total = max(model.contexts, 1)
    kept = (before - take(before, model.word_discounts)) / total
    # What the discounts leave is shared evenly by all known words and one unknown word.
    left = model.held_back / total if model.contexts else 1.0
    alone = kept + left / (model.types + 1)

    follows, ones, twos, more = _search(model, "context", "context-stats", distinct, 4).T
    d1, d2, d3 = model.pair_discounts
    with np.errstate(divide="ignore", invalid="ignore"):
        weight = np.where(follows > 0, (d1 * ones + d2 * twos + d3 * more) / follows, 1.0)
    pairs, pair = np.unique(_pair_key(previous, token, model.bits), return_inverse=True)
    times = _search(model, "pair", "pair-times", pairs, 1)[:, 0]
    own = (times - take(times, model.pair_discounts))[pair] / np.maximum(follows[there], 1)
    return own + weight[there] * alone[here], seen[here]


def score_of(model: Model, text: str | Column) -> Column:
    """Struct with a text's token count, tokens known to the model, its log10 probability, and
    that of a model which looks at each word alone and adds half a count to each. Null is empty.
    """

    @F.arrow_udf("n_tokens long, n_known long, score double, base_score double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [[np.zeros(0)] for _ in range(4)]
        for token, previous, bounds in tokens(texts):
            odds, seen = score_tokens(model, token, previous)
            plain = (seen + 0.5) / (model.tokens + 0.5 * (model.types + 1))
            for out, values in zip(rows[1:], (seen > 0, np.log10(odds), np.log10(plain)), strict=True):
                out.append(np.add.reduceat(values, bounds[:-1], dtype=np.float64))
            rows[0].append(np.diff(bounds))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        columns = [pa.array(np.concatenate(x), safe=False).cast(k) for x, k in zip(rows, kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "score", "base_score"])

    return score(F.col(text) if isinstance(text, str) else text)
