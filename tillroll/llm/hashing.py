"""Hashes of any span of a byte string, in numpy: one pass over the bytes, then one step per span."""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


_BYTE = mixed(np.arange(1, 257, dtype=U) * U(_BASE))


class Spans:
    """Rolling hashes modulo 2**64. ``Spans(data).of(starts, ends)`` hashes data[start:end] for each pair."""

    _power = _inverse = np.ones(1, U)

    def __init__(self, data: bytes):
        n = len(data)
        if n >= len(Spans._power):
            size = max(1 << 16, 1 << n.bit_length())
            Spans._power, Spans._inverse = (np.cumprod(np.concatenate([np.ones(1, U), np.full(size, b, U)]), dtype=U) for b in (_BASE, _INVERSE))
        self.sums = np.zeros(n + 1, U)
        np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * Spans._power[:n], dtype=U, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * Spans._inverse[starts] + (ends - starts).astype(U))

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` bytes, by start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * Spans._inverse[:n] + U(length)) if n > 0 else np.zeros(0, U)
