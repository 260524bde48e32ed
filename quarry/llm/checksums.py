"""CRC-32 of many words and word runs at once, as NumPy arrays.

A CRC is linear: the value of two joined strings is the first one's value moved on by the second one's
length, combined with the second one's value. So word runs need no second look at their bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Longer words are left to zlib, one by one.
_SHORT = 64
_BYTES = np.arange(256, dtype=np.uint32)


def _byte_table() -> np.ndarray:
    table = _BYTES.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


def _look_up(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (tables[0][values & 255] ^ tables[1][(values >> 8) & 255] ^ tables[2][(values >> 16) & 255] ^ tables[3][values >> 24])


_TABLE = _byte_table()
#: _MOVES[n] moves a value on by n zero bytes, one table for each of its bytes.
_MOVES = np.empty((_SHORT, 4, 256), np.uint32)
_MOVES[0] = np.stack([_BYTES << np.uint32(8 * j) for j in range(4)])
for _n in range(1, _SHORT):
    _MOVES[_n] = _TABLE[_MOVES[_n - 1] & 255] ^ (_MOVES[_n - 1] >> 8)


def moved(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC values moved on by ``lengths`` zero bytes each."""
    low = lengths & (_SHORT - 1)
    out = _MOVES[low, 0, values & 255]
    for j in range(1, 4):
        out ^= _MOVES[low, j, (values >> np.uint32(8 * j)) & 255]
    far = np.flatnonzero(lengths >= _SHORT)
    if len(far):
        step = _TABLE[_MOVES[_SHORT - 1] & 255] ^ (_MOVES[_SHORT - 1] >> 8)
        left = lengths[far] // _SHORT
        while left.any():
            odd = far[(left & 1) == 1]
            out[odd] = _look_up(step, out[odd])
            step, left = _look_up(step, step), left >> 1
    return out


def word_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each word."""
    sizes = end - start
    order = np.argsort(-np.minimum(sizes, _SHORT + 1), kind="stable")
    sorted_sizes, first = sizes[order], start[order]
    long = int(np.searchsorted(-sorted_sizes, -_SHORT, side="left"))
    values = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for j in range(int(sorted_sizes[long]) if long < len(order) else 0):
        upto = int(np.searchsorted(-sorted_sizes[long:], -j, side="left")) + long
        now = values[long:upto]
        values[long:upto] = _TABLE[(now ^ data[first[long:upto] + j]) & 255] ^ (now >> 8)
    values ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        values[i] = zlib.crc32(data[first[i]:first[i] + sorted_sizes[i]])
    out = np.empty_like(values)
    out[order] = values
    return out


def run_crcs(words: np.ndarray, sizes: np.ndarray, longest: int) -> list[np.ndarray]:
    """CRC-32 of all runs of 1 to ``longest`` neighbouring words joined by a space.

    ``words`` and ``sizes`` are the words' own values and byte lengths. Entry ``n - 1`` of the result holds
    the runs of n words by their first word.
    """
    runs, space, one = [words], np.uint32(zlib.crc32(b" ")), np.ones(1, np.int64)
    for n in range(1, longest):
        before = moved(runs[-1][:-1], one) ^ space
        runs.append(moved(before, sizes[n:]) ^ words[n:])
    return runs
