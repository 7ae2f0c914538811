"""Hashes of the words of many texts at once.

Texts arrive as Arrow string arrays.  A word's hash is a polynomial in its
bytes modulo 2**64, taken from running sums over the text, so no Python string
is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed together; longer runs only happen inside one single word.
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words are runs without ASCII white space; A-Z count as a-z.
PLAIN = np.array([0 if c in b" \t\n\r\x0b\x0c" else c | 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: As PLAIN, but punctuation separates words too.
ALPHANUMERIC = np.array([0 if c < 128 and not chr(c).isalnum() else PLAIN[c] for c in range(256)], np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _BLOCK + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _hash_block(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of ``data``; ``firsts``: where texts begin."""
    solid = data != 0
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = firsts[(firsts > 0) & (firsts < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return begin, mix((sums[end] - sums[begin]) * _power_table(_INVERSE, len(data))[begin])


def word_hashes(texts: pa.Array, letters: np.ndarray = PLAIN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, words of each text, hashes of all these words).

    ``texts`` must not hold nulls.  Texts come whole and in order, as many at
    a time as fill a block.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, "right")) - 1)
        low, high = int(offsets[first]), int(offsets[last])
        begins, hashes = [], []
        while low < high:
            stop = min(low + _BLOCK, high)
            data = letters[buffer[low:stop]]
            while stop < high:  # end a block of a long text between two words
                spaces = np.flatnonzero(data == 0)
                if len(spaces):
                    stop = low + int(spaces[-1]) + 1
                    data = data[: stop - low]
                    break
                stop = min(stop + (stop - low), high)
                data = letters[buffer[low:stop]]
            begin, found = _hash_block(data, offsets[first:last] - low)
            begins.append(begin + low)
            hashes.append(found)
            low = stop
        begin = np.concatenate(begins) if begins else np.zeros(0, np.int64)
        counts = np.diff(np.searchsorted(begin, offsets[first : last + 1]))
        yield first, counts, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        first = last
