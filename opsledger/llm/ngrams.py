"""Hashed byte n-grams of whole texts, as one matrix row per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from opsledger.llm.text_blocks import TextBlock

# Odd multipliers that scatter the bytes of an n-gram over the columns.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)
_WINDOW = 1 << 20


def _codes(data: np.ndarray, length: int, bits: int) -> np.ndarray:
    """A column number for the n-gram that begins at each byte."""
    values = data.astype(np.uint32) + np.uint32(1)
    count = len(data) - length + 1
    total = np.full(count, length, np.uint32) * _FACTORS[-1]
    for i in range(length):
        total = (total ^ (values[i : i + count] * _FACTORS[i])) * _FACTORS[(i + 1) % 4]
        total ^= total >> np.uint32(15)
    return total >> np.uint32(32 - bits)


def hashed_ngrams(block: TextBlock, lengths: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Cells ``row * 2**bits + column`` of every n-gram in the block, in pieces of bounded size.

    N-grams never cross from one text into the next.
    """
    row_of = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    for length in lengths:
        for start in range(0, len(block.data) - length + 1, _WINDOW):
            data = block.data[start : start + _WINDOW + length - 1]
            count = len(data) - length + 1
            first, last = row_of[start : start + count], row_of[start + length - 1 : start + length - 1 + count]
            yield ((first << bits) + _codes(data, length, bits))[first == last]


def ngram_presence(block: TextBlock, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    """Which hashed n-grams occur in each text."""
    present = np.zeros((len(block.bounds) - 1) << bits, bool)
    for cells in hashed_ngrams(block, lengths, bits):
        present[cells] = True
    return present.reshape(-1, 1 << bits)


def ngram_counts(block: TextBlock, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    """How often each hashed n-gram occurs in each text."""
    rows = len(block.bounds) - 1
    counts = np.zeros(rows << bits, np.float32)
    for cells in hashed_ngrams(block, lengths, bits):
        counts += np.bincount(cells, minlength=rows << bits)
    return counts.reshape(-1, 1 << bits)
