"""Vectorised word and n-gram hashing of Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once, so a task needs a fixed amount of
memory besides its longest text, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_BYTES = np.arange(256)
#: Words of letters and digits: every byte but ASCII controls, blanks and punctuation.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Words between white space.
NOT_BLANK = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
EXACT_CASE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
#: Byte values for hashing that make no difference between A-Z and a-z.
ANY_CASE = EXACT_CASE[_LOWER]
ORDER = _RANDOM.integers(1, 2**64, 512, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, byte offsets from 0, bytes).

    A null counts as an empty text. A text longer than ``max_bytes`` makes a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in bytes, and each text's first word (one more entry at the end)."""
    mask = in_word[data]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.concatenate(([False], mask[:-1]))
    after = np.concatenate((mask[1:], [False]))
    before[begins] = False
    after[begins - 1] = False
    if len(data):
        after[-1] = False
    starts = np.flatnonzero(mask & ~before)
    ends = np.flatnonzero(mask & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = ANY_CASE) -> np.ndarray:
    """64-bit hashes of byte spans, from one running sum over all bytes."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, with the number of the text each is from.

    A text of fewer words, but not none, gives one shingle of all its words.
    """
    counts = np.diff(firsts)
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * ORDER[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[:n] == owner[size - 1 :] if n else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    rest = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        rest[has] += hashes[firsts[short[has]] + k] * ORDER[k]
    rest += counts[short].astype(np.uint64) * ORDER[-1]
    return np.concatenate((owner[:n][whole], short)), mix(np.concatenate((total[whole], rest)))
