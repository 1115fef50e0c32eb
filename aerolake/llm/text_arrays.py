"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A character beyond ASCII is made of bytes from 0x80 up, so a character class
that treats all of them alike can be read byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CODES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, every other byte as it is.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Every byte but the ASCII white space U+0009..U+000D and U+0020.
VISIBLE = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = (
    (_CODES >= 128)
    | ((_CODES >= 48) & (_CODES <= 57))
    | ((_CODES >= 65) & (_CODES <= 90))
    | ((_CODES >= 97) & (_CODES <= 122))
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def encoded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets between its texts.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, size: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``encoded`` in runs of texts of at most ``size`` bytes, or of one longer text.

    This bounds the memory that the arrays derived from a batch take.
    """
    data, bounds = encoded(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        stop = max(start + 1, stop)
        yield data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
        start = stop


def words(
    data: np.ndarray, bounds: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the n + 1 word offsets between texts.

    A word is a longest run of bytes that ``letters`` marks within one text.
    """
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def single_spaced(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as words between white space, each followed by one blank.

    Returns their bytes and offsets, then the words' starts, ends and offsets.
    """
    starts, ends, offsets = words(data, bounds, VISIBLE)
    lengths = ends - starts
    spaced = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    kept = data[VISIBLE[data]]
    spaced[np.arange(len(kept)) + np.repeat(np.arange(len(lengths)), lengths)] = kept
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    return spaced, np.append(starts, len(spaced))[offsets], starts, starts + lengths, offsets


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(base: int, length: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < length:
        table = np.full(length + (length >> 2) + 1, base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:length]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal spans have equal hashes.

    Each is a difference of two prefix sums of a polynomial in an odd base,
    moved to a common power by the base's inverse modulo 2**64.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))
    np.cumsum(terms, out=sums[1:])
    back = _power_table(_INVERSE, len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes."""
    count = len(items) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + items[k : k + count]
    return mixed(total)
