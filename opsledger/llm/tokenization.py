"""Fast whole-text tokenization with a vocabulary file of the tokenizers library.

Byte-pair encoders split a text into words first and then encode each word by
itself. Words repeat, so each worker encodes a word once and looks its ids up
afterwards, which is many times faster than encoding every text anew and gives
the same ids.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from opsledger.llm.text_blocks import SpanHasher, TextBlock, text_blocks

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0D]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
# Rarer white space, its UTF-8 bytes as one number, and the bytes that it ends with.
_RARE_SPACES = [
    int.from_bytes(chr(c).encode())
    for c in (0x0B, 0x0C, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]
_RARE_END = np.zeros(256, bool)
_RARE_END[[c & 0xFF for c in _RARE_SPACES]] = True

_ENCODED_AT_ONCE = 4096


class TokenBlock(NamedTuple):
    """Ids of some consecutive texts: row ``first + i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    first: int
    ids: np.ndarray
    bounds: np.ndarray


def _behind_rare_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those of ``places`` that follow a character of ``_RARE_SPACES``."""
    places = places[_RARE_END[data[places - 1]]]
    number, found = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
    for length in (1, 2, 3):
        number |= data[np.maximum(places - length, 0)].astype(np.int64) << 8 * (length - 1)
        found |= np.isin(number, _RARE_SPACES)
    return places[found]


class WordCachingEncoder:
    """Encodes string columns to token ids, remembering the ids of each word.

    The tokenizer must split words where white space begins and between a plain
    letter and a punctuation mark, as byte-pair vocabularies do. The first texts
    are encoded both ways; a mismatch raises ``ValueError``.

    ``end_id`` is appended to every text. ``max_words`` bounds the memory of one
    worker: a fuller cache starts afresh.
    """

    def __init__(self, tokenizer_file: str, end_id: int, max_words: int = 2_000_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._end_id = end_id
        self._max_words = max_words
        self._hash = SpanHasher()
        self._checked = False
        self._forget()

    @property
    def vocab_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted hashes, and where the ids of each begin
        self._at = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, block: TextBlock) -> np.ndarray:
        """Where the pieces of the block begin: texts, runs of white space and, behind a letter, punctuation."""
        data = block.data
        space = _SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (space[1:] & ~space[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
        begins[_behind_rare_space(data, np.flatnonzero(begins))] = False
        begins[block.bounds] = True
        begins[-1] = False
        return np.flatnonzero(begins)

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin but do not end with white space, encoded as one text, and the number of ids of each."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        begins = np.cumsum([0, *map(len, words)])[1:]
        owner = np.searchsorted(begins, [first for first, _ in encoding.offsets], "right")
        return np.array(encoding.ids, np.uint32), np.bincount(owner, minlength=len(words))

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        # White space at the end of a word would run together with that of the next.
        apart = _SPACE[data[starts]] & ~np.array([word[-1].isspace() for word in words])
        order = np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])
        words = [words[i] for i in order.tolist()]
        joined = int(apart.sum())
        ids, counts = [self._ids], []
        for first in range(0, joined, _ENCODED_AT_ONCE):
            found = self._joined(words[first : min(first + _ENCODED_AT_ONCE, joined)])
            ids.append(found[0])
            counts.append(found[1])
        for found in self._encode(words[joined:]):
            ids.append(np.array(found, np.uint32))
            counts.append([len(found)])
        count = np.empty(len(order), np.int64)
        at = np.empty(len(order), np.int64)
        count[order] = np.concatenate(counts)
        at[order] = len(self._ids) + np.cumsum(count[order]) - count[order]
        place = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, place, hashes)
        self._at = np.insert(self._at, place, at)
        self._count = np.insert(self._count, place, count)
        self._ids = np.concatenate(ids)

    def _block(self, block: TextBlock) -> TokenBlock:
        starts = self._pieces(block)
        ends = np.append(starts[1:], len(block.data))[: len(starts)]
        hashes = self._hash(block.data, starts, ends)
        unique, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > self._max_words:
            self._forget()
        new = np.append(self._known, 0)[np.searchsorted(self._known, unique)] != unique
        if new.any():
            self._learn(block.data, unique[new], starts[example[new]], ends[example[new]])
        slot = np.searchsorted(self._known, unique)[which]
        counts = self._count[slot]
        # One more place behind the last piece of each text takes the end id.
        before = np.concatenate([[0], np.cumsum(counts)])
        bounds = before[np.searchsorted(starts, block.bounds)] + np.arange(len(block.bounds))
        total = int(before[-1])
        taken = self._ids[np.repeat(self._at[slot] - before[:-1], counts) + np.arange(total)]
        ids = np.full(total + len(block.bounds) - 1, self._end_id, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[bounds[1:] - 1] = False
        ids[inside] = taken
        return TokenBlock(block.first, ids, bounds)

    def encode(self, texts: pa.Array) -> Iterator[TokenBlock]:
        """The ids of every whole text, in blocks of bounded size; a null text has the end id alone."""
        for block in text_blocks(texts):
            tokens = self._block(block)
            if not self._checked:
                self._checked = True
                text = block.data[: block.bounds[1]].tobytes().decode()
                if tokens.ids[: tokens.bounds[1]].tolist() != [*self._encode([text])[0], self._end_id]:
                    raise ValueError("this tokenizer does not encode words independently of each other")
            yield tokens


def worker_encoder(tokenizer_file: str, end_id: int) -> WordCachingEncoder:
    """The encoder of this worker process, with the words that earlier tasks have met.

    A task brings its code along, so what outlives it hangs on a module that only the process knows.
    """
    state = sys.modules.setdefault("opsledger_worker_state", ModuleType("opsledger_worker_state"))
    if getattr(state, "encoder_of", None) != (tokenizer_file, end_id):
        state.encoder, state.encoder_of = WordCachingEncoder(tokenizer_file, end_id), (tokenizer_file, end_id)
    return state.encoder
