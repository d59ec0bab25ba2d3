"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and gives every position a
probability for each language; a document's probabilities are the mean over its positions.
Both directions start afresh at each word, so equal words get equal labels and a block of
texts runs each distinct word once. Training is plain numpy, by backpropagation through
time over words of equal length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlake.llm import words

LONGEST = 24  # bytes; a longer run of letters is read in pieces of this length

# ASCII letters in lower case; other ASCII characters end a word; bytes beyond ASCII stay.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class Network:
    """Weights of a trained network; ``languages`` names its outputs.

    ``inputs`` holds, per direction and byte, the input's share of the three gates;
    ``states`` maps the previous state to the gates; ``out`` and ``bias`` give the labels.
    """

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run(inputs, states, codes, keep=None):
    """States of one direction after each byte of ``codes``; ``keep`` collects the gates."""
    size = states.shape[0]
    h = np.zeros((len(codes), size), np.float32)
    every = np.empty((codes.shape[1], len(codes), size), np.float32)
    for t in range(codes.shape[1]):
        given, carried = inputs[codes[:, t]], h @ states
        gates = _sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size :] + reset * carried[:, 2 * size :])
        if keep is not None:
            keep.append((h, update, reset, fresh, carried[:, 2 * size :]))
        h = fresh + update * (h - fresh)
        every[t] = h
    return every


def position_probabilities(net: Network, codes: np.ndarray, keep=None) -> np.ndarray:
    """Language probabilities of every byte of equally long words: position, word, language."""
    ahead = _run(net.inputs[0], net.states[0], codes, None if keep is None else keep[0])
    back = _run(net.inputs[1], net.states[1], codes[:, ::-1], None if keep is None else keep[1])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    if keep is not None:
        keep[2].append(both)
    logits = both @ net.out + net.bias
    logits -= logits.max(axis=2, keepdims=True)
    odds = np.exp(logits)
    return odds / odds.sum(axis=2, keepdims=True)


def _back(net: Network, side: int, codes, kept, wanted, grads) -> None:
    """Backpropagate one direction through time; ``wanted`` is the loss's slope by state."""
    size = net.states[side].shape[0]
    slope = np.zeros((len(codes), size), np.float32)
    for t in reversed(range(codes.shape[1])):
        before, update, reset, fresh, carried = kept[t]
        slope = slope + wanted[t]
        d_fresh = slope * (1 - update) * (1 - fresh * fresh)
        d_update = slope * (before - fresh) * update * (1 - update)
        d_reset = d_fresh * carried * reset * (1 - reset)
        d_given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
        d_carried = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
        np.add.at(grads[0][side], codes[:, t], d_given)
        grads[1][side] += before.T @ d_carried
        slope = slope * update + d_carried @ net.states[side].T


def gradients(net: Network, codes: np.ndarray, labels: np.ndarray) -> tuple[float, list]:
    """Mean loss over all positions of the words, and its slope by each array of weights."""
    keep = ([], [], [])
    odds = position_probabilities(net, codes, keep)
    n, every = odds.shape[0] * odds.shape[1], np.arange(len(codes))
    loss = -float(np.log(odds[:, every, labels] + 1e-9).mean())
    odds[:, every, labels] -= 1
    odds /= n
    both = keep[2][0]
    grads = [np.zeros_like(net.inputs), np.zeros_like(net.states)]
    grads.append(np.einsum("tnh,tnk->hk", both, odds))
    grads.append(odds.sum(axis=(0, 1)))
    by_state = odds @ net.out.T
    size = net.states.shape[1]
    _back(net, 0, codes, keep[0], by_state[:, :, :size], grads)
    _back(net, 1, codes[:, ::-1], keep[1], by_state[::-1, :, size:], grads)
    return loss, grads


def train(
    samples: list[tuple[str, bytes]], hidden: int = 16, steps: int = 900, batch: int = 512, seed: int = 7
) -> Network:
    """Fit a network to pairs of a language and a word, by Adam on batches of one length."""
    languages = sorted({language for language, _ in samples}) or ["und"]
    index, rng = {x: i for i, x in enumerate(languages)}, np.random.default_rng(seed)
    by_length: dict[int, tuple[list, list]] = {}
    for language, word in samples:
        codes, labels = by_length.setdefault(len(word), ([], []))
        codes.append(np.frombuffer(word, np.uint8))
        labels.append(index[language])
    groups = [(np.stack(codes), np.array(labels)) for codes, labels in by_length.values()]
    net = Network(
        languages,
        rng.normal(0, 0.3, (2, 256, 3 * hidden)).astype(np.float32),
        rng.normal(0, 1 / math.sqrt(hidden), (2, hidden, 3 * hidden)).astype(np.float32),
        rng.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    if not groups or len(languages) < 2:
        return net
    weights = [net.inputs, net.states, net.out, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.array([labels.size for _, labels in groups], float)
    for step in range(1, steps + 1):
        codes, labels = groups[rng.choice(len(groups), p=share / share.sum())]
        chosen = rng.integers(0, len(labels), min(batch, len(labels)))
        _, grads = gradients(net, codes[chosen], labels[chosen])
        rate = 0.02 * (1 - step / (steps + 1)) * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * m / (np.sqrt(s) + 1e-8)
    return net


def _letter_spans(data, offsets):
    """Bytes in lower case, and the spans of letter runs cut to at most ``LONGEST`` bytes."""
    data = _LETTERS[data]
    starts, ends, before = words.spans(data == 32, offsets)
    pieces = -(-(ends - starts) // LONGEST)
    if len(pieces) and pieces.max() > 1:
        total = np.concatenate([[0], np.cumsum(pieces)])
        number = np.arange(total[-1]) - np.repeat(total[:-1], pieces)
        limit = np.repeat(ends, pieces)
        starts = np.repeat(starts, pieces) + number * LONGEST
        ends, before = np.minimum(starts + LONGEST, limit), total[before]
    return data, starts, ends, before


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _spread_words(texts: pa.Array, most: pa.Array) -> pa.Array:
    """Words of each text, evenly spaced over its whole length."""
    rows = []
    for data, offsets in words.blocks(texts):
        data, starts, ends, before = _letter_spans(data, offsets)
        raw = data.tobytes()
        for a, b in zip(before[:-1], before[1:], strict=True):
            chosen = np.unique(np.linspace(a, b - 1, min(b - a, most[0].as_py())).astype(int)) if b > a else []
            rows.append([raw[starts[i] : ends[i]] for i in chosen])
    return pa.array(rows, pa.list_(pa.binary()))


def fit(
    docs: DataFrame, text: str = "text", label: str = "lang", per_language: int = 300, per_text: int = 150
) -> Network:
    """Train on a bounded sample: about ``per_language`` texts of each language, of each up to
    ``per_text`` words spread over the whole text. Rows without a label or text are left out;
    without any labelled row the network knows only ``und``.
    """
    known = docs.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = {language: min(1.0, per_language / n) for language, n in counts.items()}
    sample = known.sampleBy("label", share, seed=11).limit(2 * per_language * max(1, len(counts)))
    rows = sample.select("label", _spread_words("text", F.lit(per_text)).alias("words")).collect()
    return train([(row["label"], bytes(word)) for row in rows for word in row["words"]])


def label_texts(net: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its probability for each text; texts without a word give 0."""
    best, scores = [], []
    for data, offsets in words.blocks(texts):
        data, starts, ends, before = _letter_spans(data, offsets)
        _, chosen, which = np.unique(words.hashes(data, starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[chosen]
        sums = np.zeros((len(chosen), len(net.languages)), np.float32)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for part in np.array_split(same, -(-len(same) // 8192)):
                codes = data[starts[chosen[part]][:, None] + np.arange(length)]
                sums[part] = position_probabilities(net, codes).sum(axis=0)
        totals = np.zeros((len(offsets) - 1, len(net.languages)))
        filled = before[1:] > before[:-1]
        if filled.any():
            totals[filled] = np.add.reduceat(sums[which], before[:-1][filled], axis=0, dtype=np.float64)
        odds = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
        best.append(odds.argmax(axis=1))
        scores.append(odds.max(axis=1))
    return np.concatenate(best or [np.zeros(0, int)]), np.concatenate(scores or [np.zeros(0)])


def language_of(net: Network, text: str | Column) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) for a text column.

    A text that is null or holds no letter gets ``und`` with score 0.
    """

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = label_texts(net, texts)
        words.release()
        names = pa.array(net.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(scores)], ["language", "score"])

    text = F.col(text) if isinstance(text, str) else text
    none = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)


def identify(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row, in place of columns of these names."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    found = docs.select(*kept, language_of(net, text).alias("_found"))
    return found.select(*kept, F.col("_found.language").alias("lang_pred"), F.col("_found.score").alias("lang_score"))
