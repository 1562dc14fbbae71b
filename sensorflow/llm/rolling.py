"""Prefix polynomial hashes over arrays: the hash of any span in constant time.

All arithmetic is modulo 2**64 on numpy arrays. Symbols are first mapped to
random 64-bit values, and every span hash is mixed before use.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)

_powers = np.ones(1, U64)
_inverses = np.ones(1, U64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, BASE, U64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = INVERSE
        _inverses = np.multiply.accumulate(steps)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """``out[i]``: the polynomial hash of the first ``i`` values."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unmixed hashes of the spans [start, end); equal for equal spans wherever they stand."""
    return (prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts]


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Unmixed hash of every window of ``width`` values, by start."""
    n = max(0, len(prefix) - width)
    return (prefix[width:] - prefix[:n]) * powers(len(prefix))[1][:n]


class Texts:
    """Texts laid end to end in one byte array, each followed by one space."""

    def __init__(self, texts: Sequence[bytes | None]):
        texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.lengths = lengths

    def __len__(self) -> int:
        return len(self.lengths)


# Bytes between words: space, tab, newline, vertical tab, form feed, carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of non-separator bytes; ``data`` ends with a separator."""
    edge = np.diff(SEPARATOR[data].view(np.int8), prepend=np.int8(1))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mixed hash of each word's bytes."""
    return mix(span_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends))
