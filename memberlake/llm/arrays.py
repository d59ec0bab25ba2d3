"""Numpy arrays in a shared folder, written by tasks and memory-mapped by workers.

Memory-mapping needs a file path, so the folder must be mounted on every machine, for
example as a network file system; a ``file:`` path names it.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np


def mounted(path: str) -> str:
    """The plain file path of ``path``; other kinds of storage can't be memory-mapped."""
    if path.startswith("file:"):
        return "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        raise ValueError(f"{path.partition('://')[0]} storage can't be memory-mapped; mount it as a folder")
    return path


def save(path: str, array: np.ndarray) -> None:
    """Write ``array`` under ``path`` in one step, so that a repeated task is harmless."""
    path = mounted(path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, path)


@lru_cache(maxsize=4096)
def load(path: str) -> np.ndarray:
    """Memory-map a saved array; one that is not there is empty."""
    path = mounted(path)
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
