"""Vectorised text hashing over Arrow batches: words, word runs and byte windows.

A batch of texts is one flat byte array with row offsets.  Prefix sums of a
polynomial hash modulo 2**64 then give the hash of any slice in constant time,
so hashing a batch costs a few numpy passes however many slices are asked for.
Every value depends on the slice's bytes alone: tasks agree on it without
exchanging anything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
GRAM = 16
BASE = 0x9E3779B97F4A7C15  # odd, so powers can be inverted modulo 2**64
BASE_INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class PrefixHash:
    """Hashes of slices of one array of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(values * powers(BASE, n), out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hash of values[start:end]; the length takes part."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(U64))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, and the offsets of the rows; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, bounds - bounds[0]


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a batch of texts.

    start, end: byte bounds of each word in ``data``; hashes: one value per
    word; first: where each row's words begin, with the total at the end.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.rows = flat_bytes(texts)
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~SPACE[self.data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        edges = self.rows[1:-1][(self.rows[1:-1] > 0) & (self.rows[1:-1] < n)]
        both = edges[inside[edges] & inside[edges + 1]]  # a word of one row may touch a word of the next
        begins[both] = ends[both] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        table = LOWER_BYTE_VALUES if lower else BYTE_VALUES
        self.hashes = PrefixHash(table[self.data]).of(self.start, self.end)
        self.first = np.searchsorted(self.start, self.rows)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.concatenate([values, np.full(-n % width, values.max(), values.dtype)]).reshape(-1, width)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each GRAM consecutive bytes: two unaligned words, mixed."""
    n = max(0, len(data) - GRAM + 1)
    data = np.ascontiguousarray(data)
    load = lambda at: np.ndarray((n,), "<u8", data, at, (1,)) if n else np.zeros(0, U64)
    h = load(0) * U64(0x9E3779B97F4A7C15) + load(8) * U64(0xC2B2AE3D27D4EB4F)
    return (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
