"""Vectorised hashing of the words and substrings in a column of texts.

Everything works on the UTF-8 bytes of a whole Arrow batch at once, so the
operators can take rolling hashes of every word window or byte window of a
text, however long, at a few nanoseconds per byte.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C55)
#: Bytes hashed at once when words are hashed, which bounds the arrays in use.
PIECE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=U64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ U64(seed & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown as longer inputs come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = U64(pow(int(_BASE), -1, 2**64))
            self.up = np.concatenate([[U64(1)], np.full(size - 1, _BASE)]).cumprod(dtype=U64)
            self.down = np.concatenate([[U64(1)], np.full(size - 1, inverse)]).cumprod(dtype=U64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def rolling(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[s:e]`` for each s, e; equal sequences hash alike wherever they stand."""
    up, down = _POWERS.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and the offsets at which each text starts (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``codes`` hashes each word, ``starts`` and ``ends`` are its byte range in
    ``raw``, and text i has the words ``first[i]`` up to ``first[i + 1]``.
    """

    raw: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and starting word of every run of ``size`` words that stays within one text."""
        last = np.repeat(self.first[1:], self.counts)
        start = np.arange(len(self.codes))
        start = start[start + size <= last]
        return rolling(self.codes, start, start + size), start


def words(column: pa.Array, lower: bool = False, separators: np.ndarray = SPACE) -> Words:
    """Split and hash the words of every text; ``lower`` takes A-Z as a-z.

    ``separators`` marks the byte values that stand between words.
    """
    raw, at = text_bytes(column)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~separators[raw]
    # A text's first byte starts a new word even when the text before it ends without a space.
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before, here = inside[:-1], inside[1:]
    starts = np.flatnonzero((here == 1) & ((before == 0) | edge))
    ends = np.flatnonzero((before == 1) & ((here == 0) | edge))
    table = LOWER_CODES if lower else BYTE_CODES
    codes = np.empty(len(starts), U64)
    cuts = np.searchsorted(starts, np.arange(0, len(raw) + PIECE_BYTES, PIECE_BYTES))
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            low = starts[a]
            codes[a:b] = rolling(table[raw[low : ends[b - 1]]], starts[a:b] - low, ends[a:b] - low)
    return Words(raw, codes, starts, ends, np.searchsorted(starts, at))
