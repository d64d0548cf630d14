"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words and windows of consecutive words get 64-bit
hashes from prefix sums of a polynomial, so the cost does not depend on the
window length.  Texts are processed in pieces of about a megabyte, cut between
words, so the working memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2 ** 63, size=256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MOD = 1 << 64


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, _MOD)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1024)
            self.up = np.concatenate([[np.uint64(1)], np.full(size, self.base, np.uint64)]).cumprod(
                dtype=np.uint64)
            self.down = np.concatenate(
                [[np.uint64(1)], np.full(size, self.inverse, np.uint64)]).cumprod(dtype=np.uint64)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def _hash_piece(data: np.ndarray) -> np.ndarray:
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edges[::2], edges[1::2]
    up, down = _BYTE_POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def document_word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """One array of word hashes per row of a text column, in order."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        if last <= row:
            yield _hash_long(data[offsets[row]:offsets[row + 1]])
            row += 1
            continue
        last = min(last, rows)
        yield from _hash_rows(data, offsets[row:last + 1])
        row = last


def _hash_rows(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Hash several rows at once, with a space put between neighbours."""
    lengths = np.diff(offsets)
    joined = np.full(int(lengths.sum()) + len(lengths), 32, dtype=np.uint8)
    shift = np.repeat(np.arange(len(lengths)), lengths)
    joined[np.arange(len(shift)) + shift] = data[offsets[0]:offsets[-1]]
    space = _IS_SPACE[joined]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    hashes = _hash_piece(joined)
    row_starts = offsets[:-1] - offsets[0] + np.arange(len(lengths))
    yield from np.split(hashes, np.searchsorted(starts, row_starts[1:]))


def _hash_long(data: np.ndarray) -> np.ndarray:
    pieces, start = [], 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            gaps = np.flatnonzero(_IS_SPACE[data[end:end + PIECE_BYTES]])
            end = min(end + (int(gaps[0]) if len(gaps) else PIECE_BYTES), len(data))
        pieces.append(_hash_piece(data[start:end]))
        start = end
    return np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words; empty when there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS.get(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * down[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
