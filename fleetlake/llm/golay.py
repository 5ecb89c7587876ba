"""Fuzzy hashing of bit strings with the binary Golay code of length 23.

The code's spheres of radius 3 fill the space, so every 23-bit value has exactly one
codeword within 3 bits.  A value at distance 3 from it has five more at distance 4;
nearer values have none.  Of two values that differ in at most one bit, the second is
therefore within 4 bits of the first one's nearest codeword: looking up that one index
among the (at most six) indices of codewords within 4 bits always finds the pair.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_CHECK_BITS = 11


def _remainder(value: int) -> int:
    for bit in range(LENGTH - 1, _CHECK_BITS - 1, -1):
        if value >> bit & 1:
            value ^= _GENERATOR << (bit - _CHECK_BITS)
    return value


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of each byte of a value; by remainder, the errors of weight 4 or less, and how many."""
    single = [_remainder(1 << bit) for bit in range(LENGTH)]
    parts = np.zeros((3, 256), dtype=np.int64)
    for bit in range(LENGTH):
        has = np.arange(256) >> (bit % 8) & 1 == 1
        parts[bit // 8, has] ^= single[bit]
    errors = np.zeros((1 << _CHECK_BITS, 6), dtype=np.int64)
    found = np.zeros(1 << _CHECK_BITS, dtype=np.int64)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            remainder = 0
            for bit in bits:
                remainder ^= single[bit]
            if weight < 4 or found[remainder] and errors[remainder, 0].bit_count() == 3:
                errors[remainder, found[remainder]] = sum(1 << bit for bit in bits)
                found[remainder] += 1
    return parts, errors, found


def near_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (0 to 4095) of the codewords within 4 bits of each value, the nearest first.

    Returns an array of six columns and a mask of the columns in use.
    """
    parts, errors, found = _tables()
    values = values.astype(np.int64)
    remainder = parts[0][values & 255] ^ parts[1][values >> 8 & 255] ^ parts[2][values >> 16]
    return (values[:, None] ^ errors[remainder]) >> _CHECK_BITS, np.arange(6) < found[remainder][:, None]
