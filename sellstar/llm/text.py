"""Words of whole texts, found and hashed with numpy for many texts at a time.

A batch of texts is held as one run of UTF-8 bytes with offsets. Words never
cross texts, and equal words have equal 64-bit keys in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word bytes: all but ASCII white space; and ASCII letters, digits and every non-ASCII byte.
SPACED = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
# Lower-cases A-Z and leaves all other bytes as they are.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 18


class Words(NamedTuple):
    """`first` has the number of each text's first word, and at its end the number of all words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty), and where each text starts, with the end at last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batch with about `size` bytes of text; a longer text comes alone."""
    _, at = flat(batch[column])
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto


def words(data: np.ndarray, texts: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes that `kind` marks, within each text."""
    inside = kind[data]
    before = np.empty(len(data), bool)
    before[1:] = inside[:-1]
    before[texts[:-1][texts[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[:-1] = inside[1:]
    after[texts[1:][texts[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, texts))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(29)
    return keys


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def keys_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key for each stretch of bytes, from differences of one running polynomial sum.

    Stretches are in order of position; long ones may overlap.
    """
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + _PIECE, "right")))
        low, high = start[a], end[b - 1]
        up, down = _powers(max(_PIECE, 1 << int(high - low).bit_length()))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(CODES[data[low:high]] * up[: high - low], out=total[1:])
        out[a:b] = (total[end[a:b] - low] - total[start[a:b] - low]) * down[start[a:b] - low]
        a = b
    return mix(out)


def word_keys(found: Words) -> np.ndarray:
    return keys_of(found.data, found.start, found.end)


def runs(keys: np.ndarray, n: int) -> np.ndarray:
    """A key for the n consecutive keys from each place on; the last n - 1 places have none."""
    size = max(0, len(keys) - n + 1)
    out = keys[:size].copy()
    for i in range(1, n):
        out *= np.uint64(BASE)
        out += keys[i : size + i]
    return mix(out)


def room(first: np.ndarray, n: int) -> np.ndarray:
    """For each place of `runs`, whether its n words lie in one text."""
    size = max(0, int(first[-1]) - n + 1)
    return np.repeat(first[1:], np.diff(first))[:size] - np.arange(size) >= n


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Marks the places from `start` up to `end` of any stretch."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for length[0] numbers, then the same from start[1], and so on."""
    stops = np.cumsum(length)
    total = int(stops[-1]) if len(stops) else 0
    return np.arange(total) + np.repeat(start - stops + length, length)
