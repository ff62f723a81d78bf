"""Vectorised hashes of words and byte ranges.

A text's bytes are weighted with powers of an odd number modulo 2**64 and summed up from the
left.  The hash of any range then costs one subtraction and one multiplication, whatever its
length, and does not depend on where in the text the range lies.
"""

from __future__ import annotations

import functools

import numpy as np

from fieldops.llm.common import mix64

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))
#: 1 for every byte other than white space (space and control codes 9 to 13).
_SOLID = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)], np.int8)
#: Bytes mapped to themselves, but A-Z to a-z.
LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size of the base and of its inverse."""
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables long enough for a text of ``length`` bytes; sizes are rounded up to be reused."""
    return _powers(max(1 << 17, 1 << int(length).bit_length()))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Hash sums of the first 0, 1, 2, ... bytes of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES.take(data) * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes give equal hashes."""
    return mix64((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the runs of bytes other than white space, in order."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    edge = np.zeros(len(data) + 2, np.int8)
    _SOLID.take(data, out=edge[1:-1])
    change = np.flatnonzero(np.diff(edge))
    return range_hashes(prefix_sums(data), change[0::2], change[1::2])
