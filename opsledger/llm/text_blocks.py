"""Vectorised work on whole text columns inside Arrow-batched tasks.

An Arrow string column already holds its texts as one run of UTF-8 bytes. The
helpers here cut such a column into blocks of bounded size and find and hash
the words of a block with a few array passes, without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Odd base of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class TextBlock(NamedTuple):
    """Some consecutive texts: row ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The UTF-8 bytes of a string column in blocks of about ``block_bytes``.

    Null counts as empty. A longer text has a block of its own, so texts are never cut.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1)
        yield TextBlock(row, content[ends[row] : ends[last]], ends[row : last + 1] - ends[row])
        row = last


# ASCII white space: everything else, whatever its script, belongs to words.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def spans(block: TextBlock, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes marked in ``inside``; no run crosses from text to text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(inside) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    cut = block.bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(inside))]
    cut = cut[inside[cut] & inside[cut - 1]]
    begins[cut] = True
    ends[cut] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(block.bounds, starts, "right") - 1


def space_separated_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of the block, parted by ASCII white space: starts, ends and text numbers."""
    return spans(block, ~_SPACE[block.data])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on the whole input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class SpanHasher:
    """64-bit hashes of byte spans, from prefix sums over the whole block.

    Equal spans hash alike wherever they stand; the length goes into the hash.
    """

    def __init__(self) -> None:
        self._up = _powers(_BASE, 1)
        self._down = _powers(_INVERSE, 1)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._up):
            self._up, self._down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))
