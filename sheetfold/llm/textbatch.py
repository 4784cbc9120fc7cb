"""Text columns of Arrow batches as byte arrays, and vectorised hashes of their words.

Texts of a batch lie next to each other in one buffer, so numpy finds and hashes the words
of thousands of texts in a few passes, without a Python object for each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_BYTES = 256  # from here on, sums of powers may be equal for different words made of certain patterns

# Bytes that belong to words: ASCII letters and digits, and all of a non-ASCII character.
ALNUM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# Bytes that belong to words where only ASCII white space parts them.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's start, plus the end; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``max_bytes`` of text (one row at least): first row, end row,
    bytes and offsets. Arrays derived from a slice stay small however many rows a batch has."""
    data, offsets = utf8(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


_known_powers: dict[tuple[int, int], np.ndarray] = {}


def _powers(bits: int, base: int) -> np.ndarray:
    """base**i modulo 2**64 for all i below 2**bits."""
    if (bits, base) not in _known_powers:
        _known_powers[bits, base] = np.concatenate([[np.uint64(1)], np.cumprod(np.full((1 << bits) - 1, base, np.uint64))])
    return _known_powers[bits, base]


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


# One random number for each byte; capital ASCII letters share that of their small ones.
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range; equal contents have equal hashes."""
    bits = max(16, int(len(values) + 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(bits, BASE)[:len(values)])])
    return mix((sums[ends] - sums[starts]) * _powers(bits, INVERSE)[starts])


def word_ranges(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each text's first word, plus the end."""
    inside = np.concatenate([[False], is_word[data], [False]])
    edges = inside[1:] != inside[:-1]
    starts, ends = edges & inside[1:], edges & inside[:-1]
    cuts = offsets[inside[offsets] & inside[offsets + 1]]  # a text ends where the next begins, within a run
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of bytes, ASCII letters taken as small."""
    hashes = range_hashes(_BYTE_VALUES[data], starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_BYTES):
        small = data[starts[i]:ends[i]].tobytes().lower()
        hashes[i] = np.uint64(int.from_bytes(hashlib.blake2b(small, digest_size=8).digest(), "little"))
    return hashes


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and each text's first word, plus the end."""
    starts, ends, first = word_ranges(data, offsets, is_word)
    return byte_hashes(data, starts, ends), first


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n neighbouring words; runs may cross texts."""
    starts = np.arange(max(0, len(hashes) - n + 1))
    return range_hashes(hashes, starts, starts + n)
