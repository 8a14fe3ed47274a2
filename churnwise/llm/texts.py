"""Whole Arrow batches of text as flat byte arrays, and the hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Work arrays take about a hundred times as many bytes.
SLICE_BYTES = 250_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A random 64-bit value for each byte, the odd base of the word polynomial and its inverse modulo 2**64.
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends. Nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``size`` bytes, or one longer text alone."""
    for batch in batches:
        _, ends = flat(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """64-bit hashes of all words in flat texts, in lower case, with ``bounds`` of each text's words."""

    powers, inverses = _powers(_BASE, 1), _powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        n = len(data)
        if len(Words.powers) <= n:
            Words.powers, Words.inverses = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        inside = ~_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = np.unique(ends[(ends > 0) & (ends < n)])
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[_LOWER[data]] * Words.powers[:n], out=sums[1:])
        self.hashes = mixed((sums[stops] - sums[starts]) * Words.inverses[starts])
        self.bounds = np.searchsorted(starts, ends)
