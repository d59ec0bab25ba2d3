"""Words of many texts at once, as positions in one buffer of UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters. Working on the
buffer with numpy avoids one Python object per word. Memory is about forty bytes for each
byte of a block.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Lower-cases A to Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_MASK = (1 << 64) - 1
_powers: dict[str, np.ndarray] = {}


def release() -> None:
    """Give freed memory back to the machine; a worker that lives on would keep it otherwise.

    The tables of powers go too, since many workers wait while others run.
    """
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def strings(texts: pa.Array) -> Iterator[str]:
    """Every text as a string, made a few at a time; null counts as empty."""
    for start in range(0, len(texts), 128):
        for text in texts.slice(start, 128).to_pylist():
            yield text or ""


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text offsets of consecutive blocks of ``texts``; null counts as empty.

    A block ends with the text that takes it over ``size`` bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, "left"))
        end = min(max(end, start + 1), len(texts))
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def spans(white: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of words before each text's end.

    ``white`` marks the bytes between words; no word reaches over the end of a text.
    """
    solid = ~white
    first, last = solid.copy(), solid.copy()
    first[1:] &= white[:-1]
    last[:-1] &= white[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = solid[heads]
    last[tails] = solid[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _grow(size: int) -> None:
    """Tables of the base's powers and inverse powers up to ``size``."""
    for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
        factors = np.full(size, base, np.uint64)
        factors[:1] = 1
        _powers[name] = np.cumprod(factors)


def powers(size: int, down: bool = False) -> np.ndarray:
    """The first powers of the hash's base, or of its inverse."""
    if not _powers or size > len(_powers["up"]):
        _grow(max(size, BLOCK + (BLOCK >> 2)))
    return _powers["down" if down else "up"][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a polynomial over the bytes, from which any stretch of them can be hashed."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=total[1:])
    return total


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes; ``total`` saves time if ``sums(data)`` is known."""
    total = sums(data) if total is None else total
    return mix((total[ends] - total[starts]) * powers(len(data) + 1, down=True)[starts])
