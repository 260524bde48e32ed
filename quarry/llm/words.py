"""Words and word shingles of many texts at once, as NumPy arrays over Arrow string columns.

The helpers work on the UTF-8 bytes of a whole Arrow batch: a byte table says which bytes belong to
words and how they are normalised, word hashes come from one prefix sum over the bytes, and shingle
hashes from the word hashes. Bytes above 0x7F belong to non-ASCII characters, so byte tables are
enough for word classes that treat all of those alike. Batches are cut into pieces of a few
megabytes, so memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64 (kept for the next piece)."""
    have = _powers.get(0)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        have = (tables[0], tables[1])
        if size <= 4 * PIECE_BYTES:
            _powers[0] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class ByteClass:
    """Which bytes make up words (``member``) and what they are compared as (``normal``)."""

    member: np.ndarray
    normal: np.ndarray


def byte_class(separators: bytes) -> ByteClass:
    """Words are runs of bytes outside ``separators``; A-Z compare as a-z."""
    member = np.ones(256, bool)
    member[list(separators)] = False
    normal = np.arange(256, dtype=np.uint8)
    normal[65:91] += 32
    return ByteClass(member, normal)


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(0x80) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of a run of texts: ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string column and each text's offsets; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (from, to, bytes, offsets) runs of about ``limit`` bytes, whole texts each."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(rows, max(stop, row + 1))
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, kind: ByteClass) -> Words:
    """Word positions (in bytes) and 64-bit word hashes of the texts in one piece."""
    n = len(data)
    inside = kind.member[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(n + 1, bool)
    ends[1:] = inside
    ends[1:n] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    starts[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((kind.normal[data].astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words (the caller keeps runs inside one text)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count].copy()
    for j in range(1, size):
        total = total * _SHINGLE_BASE + hashes[j:j + count]
    return mix(total)
