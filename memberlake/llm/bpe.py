"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state and an arc for each byte. Each merge adds a gadget: a
new arc for the joined token wherever its two parts could follow each other, while the arc
from the left part to the right part closes. In the finished automaton exactly one path of
arcs spells a given word, and its labels are the word's tokens.

A state is known by the label of the arc that led to it. With tens of thousands of merges the
full table would hold billions of arcs, so an arc is worked out from the gadgets when it is
first needed and then kept in the table.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from memberlake.llm import words

# How byte-level tokenizers cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE_AFTER_SPACE = regex.compile(r"\s ")

# Entries kept in a worker's tables of arcs and of encoded words.
KEPT = 700_000


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves, and the others, in order,
    as the characters from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """The automaton of one vocabulary; ``labels`` holds each token's bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], added: dict[str, int]):
        byte = byte_of_character()
        spelled = {token: bytes(byte[c] for c in token) for token in vocabulary}
        self.labels = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, number in vocabulary.items():
            self.labels[number] = spelled[token]
        self.added = added
        for token, number in added.items():
            self.labels[number] = token.encode()
        self.sizes = list(map(len, self.labels))
        self.longest = max(self.sizes)
        self.born = {vocabulary[t]: -1 for t in vocabulary if len(t) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.closed: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        self.spelling: dict = {}
        for number in self.born:
            self._spell(number)
        for when, (left, right) in enumerate(merges):
            self._add_gadget(when, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def _spell(self, token: int) -> None:
        node = self.spelling
        for b in self.labels[token]:
            node = node.setdefault(b, {})
        node[-1] = token

    def _add_gadget(self, when: int, left: int, right: int, joined: int) -> None:
        self.closed.setdefault((left, right), when)
        if joined not in self.born:
            self.born[joined], self.parts[joined] = when, (left, right)
            self._spell(joined)

    def _is_open(self, state: int, label: int) -> bool:
        """Whether ``label`` may follow ``state``: go back to the gadgets that made the two and
        see whether one before them had closed the way between their parts."""
        now = len(self.closed) + 1
        while True:
            if self.closed.get((state, label), now) < now:
                return False
            made, follows = self.born[state], self.born[label]
            if made < 0 and follows < 0:
                return True
            if follows >= made:
                # Gadgets join from the left, so this one has also closed its own pair before it.
                label, now = self.parts[label][0], follows + 1
            else:
                state, now = self.parts[state][1], made

    def path(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``.

        Longer arcs are tried first. Only one state can be reached at each place of the word,
        so a place from which no arc leads on is never tried twice.
        """
        arcs, length, at, state = self.arcs, len(word), 0, -1
        found, choices, stuck = [], [], set()
        while at < length:
            if len(choices) == len(found):
                node, options = self.spelling, []
                for b in word[at : at + self.longest]:
                    node = node.get(b)
                    if node is None:
                        break
                    label = node.get(-1)
                    if label is not None:
                        options.append(label)
                choices.append(options)
            options = choices[-1]
            while options:
                label = options.pop()
                if state >= 0:
                    way = arcs.get(state << 32 | label)
                    if way is None:
                        if len(arcs) > KEPT:
                            arcs.clear()
                        way = arcs[state << 32 | label] = self._is_open(state, label)
                    if not way:
                        continue
                end = at + self.sizes[label]
                if end not in stuck:
                    found.append(label)
                    at, state = end, label
                    break
            else:
                stuck.add(at)
                choices.pop()
                at -= self.sizes[found.pop()]
                state = found[-1] if found else -1
        return found


class _Encoded(dict):
    """Token ids of words as little-endian bytes, worked out when first asked for."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        if len(self) > KEPT:
            self.clear()
        self[word] = found = self.make(word)
        return found


class Codec:
    """Encoding and decoding of whole texts with the automaton of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            described = json.load(source)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in described["model"]["merges"]]
        added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.automaton = Automaton(described["model"]["vocab"], merges, added)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = _Encoded(self._word)
        self.chunks = _Encoded(self._chunk)

    def _word(self, word: str) -> bytes:
        path = self.automaton.path(word.encode())
        return struct.pack(f"<{len(path)}I", *path)

    def _chunk(self, chunk: str) -> bytes:
        """Ids of what stands between two spaces, with the first of them."""
        parts = SPLIT.findall(" " + chunk)
        return self._word(parts[0]) if len(parts) == 1 else b"".join(map(self.words.__getitem__, parts))

    def _plain(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))
        # No white space stands before a space, so each space starts a new word.
        first, *rest = text.split(" ")
        return b"".join([*map(self.words.__getitem__, SPLIT.findall(first)), *map(self.chunks.__getitem__, rest)])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.marks is None or not any(mark in text for mark in self.automaton.added):
            return self._plain(text)
        added = self.automaton.added
        return b"".join(
            np.array([added[p]], "<u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(self.marks.split(text))
        )

    def decode(self, ids: bytes) -> str:
        """The labels of ``ids``, one after the other, read as UTF-8."""
        labels = self.automaton.labels
        return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode(text: str | Column, tokenizer: str) -> Column:
    """Token ids of each text as binary, four little-endian bytes an id; null counts as empty.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, present on every machine.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        worker = _codec(tokenizer)
        return pa.array([worker.encode(t) for t in words.strings(texts)], pa.binary())

    return encoded(F.col(text) if isinstance(text, str) else text)


def decode(ids: str | Column, tokenizer: str) -> Column:
    """The text of token ids as ``encode`` returns them; null counts as empty."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        worker = _codec(tokenizer)
        return pa.array([worker.decode(r or b"") for r in rows.to_pylist()], pa.string())

    return decoded(F.col(ids) if isinstance(ids, str) else ids)
