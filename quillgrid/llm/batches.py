"""What the text operators share: models for tasks, blocks of bounded size, and hashes of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Characters that one numpy block holds at most, unless a single text is longer.
BLOCK_CHARS = 1 << 20


def share(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """A function that gives a task the model, which every executor gets once, with its code."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(sent.value)


def unused(name: str, columns: list[str]) -> str:
    """`name`, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def blocks(texts: list[str], size: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding at most `size` characters, or a single text."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each consecutive run of `lengths` values; an empty run sums to 0."""
    running = np.cumsum(values)
    total = np.zeros(len(values) + 1, dtype=running.dtype)
    total[1:] = running
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


# Base of the polynomial hash, odd, and its inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)
UNDO = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class SpanHasher:
    """64-bit hashes of many spans of one array, from one running sum."""

    def __init__(self):
        self.powers = np.ones(1, dtype=np.uint64)

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each values[start:end]; equal spans hash alike wherever they stand."""
        n = len(values)
        while len(self.powers) <= n:
            self.powers = np.concatenate((self.powers, self.powers * self.powers[-1] * BASE))
        values = values.astype(np.uint64) + np.uint64(1)
        running = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * values * self.powers[:n], out=running[1:])
        # Dividing by the power of the start (odd numbers have inverses) takes the place out.
        return (running[ends] - running[starts]) * self.powers[n - starts] * UNDO ** np.uint64(n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))
