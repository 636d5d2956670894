"""Word hashes of whole Arrow string columns, without a Python object per word.

Texts are read straight from the column's UTF-8 buffer.  ASCII letters are
lower-cased on request; words are runs of anything but space, tab, line feed,
vertical tab, form feed and carriage return.  A word becomes a 64-bit
polynomial hash over a fixed random byte table, equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text is processed in runs of rows of about this many bytes; a longer text is a run of its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_table(lower: bool) -> np.ndarray:
    table = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MULTIPLIER)
    if lower:
        table[65:91] = table[97:123]
    table[_SPACES] = 0
    return table


_TABLES = {lower: _byte_table(lower) for lower in (False, True)}
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False


class Words(NamedTuple):
    """Words of the rows ``first`` to ``first + len(bounds) - 1`` of a column."""

    first: int
    hashes: np.ndarray  # uint64, all rows' words one after another
    bounds: np.ndarray  # row i has hashes[bounds[i]:bounds[i + 1]]
    data: np.ndarray  # UTF-8 bytes of these rows
    places: np.ndarray  # where in ``data`` each word begins

    def spell(self, k: int) -> bytes:
        """The ``k``-th word itself."""
        end = self.places[k + 1] if k + 1 < len(self.places) else len(self.data)
        return self.data[self.places[k] : end].tobytes().rstrip(_SPACES.tobytes())


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER | np.uint64(1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_words(data: np.ndarray, ends: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, the word bounds of texts that end at ``ends``, and the words' places."""
    begins = ends[:-1]
    is_word = _IS_WORD[data]
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1]
    inner = begins[begins < len(data)]
    starts[inner] = is_word[inner]
    at = np.flatnonzero(starts)
    bounds = np.searchsorted(at, ends)
    if not len(at):
        return np.empty(0, dtype=np.uint64), bounds, at
    values = _TABLES[lower][data[at[0] :]]
    lengths = np.diff(at, append=len(data))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    values *= _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, at - at[0])), bounds, at


def column_words(column: pa.Array, lower: bool = True) -> Iterator[Words]:
    """Word hashes of every text of a string column; null and empty texts have none."""
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        lo, hi = offsets[row], offsets[stop]
        hashes, bounds, places = _hash_words(data[lo:hi], offsets[row : stop + 1] - lo, lower)
        yield Words(row, hashes, bounds, data[lo:hi], places)
        row = stop


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words; empty for fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _MULTIPLIER | np.uint64(1)
        out += hashes[k : k + n]
    return mix(out)
