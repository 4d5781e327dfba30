"""Words of many texts at once, as offsets into the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Hashing works through the bytes in pieces of this many, so that its tables stay small.
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_PIECE, _BASE, dtype=np.uint64)) * np.uint64(pow(_BASE, -1, 1 << 64))
    _INVERSE = np.cumprod(np.full(_PIECE, pow(_BASE, -1, 1 << 64), dtype=np.uint64)) * np.uint64(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64): nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]``; text t has words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``size`` bytes together; a longer text is alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start, before = 0, 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start, before = end, int(ends[end - 1])


def split_words(texts: pa.Array, lower: bool = False, outside: np.ndarray = SPACE) -> Words:
    """Runs of bytes that aren't ``outside`` (by default ASCII white space); ``lower`` turns A-Z to a-z first."""
    data, edges = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~outside[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[edges] = True
    after_gap = np.concatenate([[True], ~inside[:-1]])[:len(data)]
    starts = np.flatnonzero(inside & (after_gap | begins[:-1]))
    before_gap = np.concatenate([~inside[1:], [True]])[:len(data)]
    ends = np.flatnonzero(inside & (before_gap | begins[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, edges))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    data, starts, ends, _ = words
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        # As many words as fit a piece; a longer word is hashed by itself.
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, side="right")))
        at, to = int(starts[i]), int(ends[j - 1])
        if to - at > _PIECE:
            total = np.uint64(0)
            for k in range(at, to, _PIECE):
                part = data[k:min(to, k + _PIECE)].astype(np.uint64) + np.uint64(1)
                total = mix(np.array([total]))[0] + (part * _POWERS[:len(part)]).sum(dtype=np.uint64)
            out[i] = total
        else:
            sums = np.zeros(to - at + 1, dtype=np.uint64)
            np.cumsum((data[at:to].astype(np.uint64) + np.uint64(1)) * _POWERS[:to - at], out=sums[1:])
            s, e = starts[i:j] - at, ends[i:j] - at
            out[i:j] = (sums[e] - sums[s]) * _INVERSE[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)
