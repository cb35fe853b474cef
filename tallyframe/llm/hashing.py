"""Words and shingles of a batch of texts as 64-bit hashes, computed on the bytes of the whole batch at once.

A word's hash is a polynomial in its bytes, taken from one running sum over
the batch, so no Python string is made per word. All sums wrap at 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time; a word that is longer stays whole.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, fold: bool = True) -> np.ndarray:
    """A value for each byte, 0 for separators; with ``fold``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    if fold:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words are runs of anything but ASCII white space, or of ASCII letters, digits and all other characters.
BY_SPACE = byte_values(b" \t\n\x0b\x0c\r")
BY_PUNCTUATION = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first ``n`` powers of the base and of its inverse modulo 2**64."""
    return _powers(max(2 * BLOCK, 1 << (n - 1).bit_length()))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8), at


@dataclass
class Block:
    """Part of a batch: whole rows and words from byte ``at`` to ``stop``.

    ``sums`` holds the running sum of the byte values times the powers of the
    base, so the hash of any bytes follows from two of its entries. ``begin``
    and ``end`` are the words' borders, counted from ``at``.
    """

    at: int
    stop: int
    sums: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the bytes from ``begin`` to ``end``, wherever they stand."""
        _, down = powers(len(self.sums))
        return mix((self.sums[end] - self.sums[begin]) * down[begin])


def blocks(column: pa.Array, values: np.ndarray = BY_SPACE) -> Iterator[Block]:
    """The batch in blocks of about a megabyte."""
    data, rows = text_bytes(column)
    at, last = int(rows[0]), int(rows[-1])
    while at < last:
        stop = min(at + BLOCK, last)
        while stop < last:  # a block ends between rows or at a separator
            border = int(rows[np.searchsorted(rows, stop)])
            gaps = np.flatnonzero(values[data[stop : min(border, stop + BLOCK)]] == 0)
            if len(gaps) or border <= stop + BLOCK:
                stop = stop + int(gaps[0]) if len(gaps) else border
                break
            stop += BLOCK
        v = values[data[at:stop]]
        inside = v != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        final = inside.copy()
        final[:-1] &= ~inside[1:]
        cuts = rows[np.searchsorted(rows, at, "right") : np.searchsorted(rows, stop)] - at
        cuts = cuts[(cuts > 0) & (cuts < stop - at)]
        first[cuts] = inside[cuts]
        final[cuts - 1] = inside[cuts - 1]
        up, _ = powers(stop - at + 1)
        sums = np.zeros(stop - at + 1, np.uint64)
        np.cumsum(v * up[: stop - at], out=sums[1:])
        yield Block(at, stop, sums, np.flatnonzero(first), np.flatnonzero(final) + 1)
        at = stop


def word_hashes(column: pa.Array, values: np.ndarray = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the batch in order, and the number of words before each row and the end."""
    _, rows = text_bytes(column)
    hashes, ends = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for block in blocks(column, values):
        hashes.append(block.hashes(block.begin, block.end))
        ends.append(block.end + block.at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(ends), rows, "right")


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` words; with fewer words, that of the whole sequence."""
    n = len(words)
    if n == 0:
        return words
    k = min(k, n)
    total = np.full(n - k + 1, k, np.uint64)
    for j in range(k):
        total = total * np.uint64(BASE) + words[j : n - k + 1 + j]
    return mix(total)


def batches(records: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The record batches cut so that ``column`` has about ``most`` bytes in each; a row is never cut."""
    for record in records:
        _, rows = text_bytes(record[column])
        at = 0
        while at < len(record):
            stop = max(at + 1, int(np.searchsorted(rows, rows[at] + most, "right")) - 1)
            yield record.slice(at, stop - at)
            at = stop
