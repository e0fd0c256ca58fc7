"""Packing documents into training sequences with a fixed number of open windows.

Every task keeps some partly filled windows. The rest of a document goes into the
window that it fills best; where it fits into none, the fullest window is closed
and a new one opened. The windows still open at the end of each task are merged.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage
from opsledger.llm.tokenization import worker_encoder

OPEN_WINDOWS = 64
MERGED_AT_ONCE = 4096
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("filled", pa.int64()),
    ]
)
_COLUMNS = _PIECES.names
_SQL = ", ".join(f"{name} bigint" for name in _COLUMNS)


class OpenWindows:
    """A bounded number of windows of ``size`` places, filled best-fit.

    ``close`` is called with the contents of every window that is given up.
    """

    def __init__(self, size: int, limit: int, close: Callable[[list, int], None]):
        self._size, self._limit, self._close = size, limit, close
        self._free: list[tuple[int, int]] = []  # free places and number of each window, ascending
        self._contents: dict[int, list] = {}
        self._next = 0

    def place(self, item: object, length: int) -> None:
        at = bisect_left(self._free, (length, -1))
        if at < len(self._free):
            free, number = self._free.pop(at)
        else:
            if len(self._free) == self._limit:
                self._give_up(*self._free.pop(0))
            free, number = self._size, self._next
            self._contents[number] = []
            self._next += 1
        self._contents[number].append(item)
        if free == length:
            self._give_up(0, number)
        else:
            insort(self._free, (free - length, number))

    def _give_up(self, free: int, number: int) -> None:
        self._close(self._contents.pop(number), self._size - free)

    def close_all(self) -> None:
        while self._free:
            self._give_up(*self._free.pop(0))


def pack(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Pack all documents, each with ``end_id`` behind it, into sequences of at most ``window`` ids.

    A document longer than a window is cut into whole windows and a rest; nothing
    else is cut. A null text counts as empty. Returns one row per piece:
    ``doc_id``, ``start`` and ``length`` within its document's ids, ``ids_crc32`` of
    those ids, ``doc_tokens``, ``sequence_id`` and ``offset``, its place in the sequence.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file, end_id)
        rows: list[tuple] = []
        sequence = TaskContext.get().partitionId() << 33

        def close(pieces: list[tuple], filled: int) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset, filled))
                offset += piece[2]
            sequence += 1

        windows = OpenWindows(window, open_windows, close)

        def closed() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(_COLUMNS)
            rows.clear()
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for tokens in encoder.encode(batch.column(1)):
                ids, bounds = tokens.ids.astype("<u4", copy=False), tokens.bounds.tolist()
                for row in range(len(bounds) - 1):
                    first, end = bounds[row], bounds[row + 1]
                    for at in range(first, end, window):
                        length = min(window, end - at)
                        checksum = zlib.crc32(ids[at : at + length])
                        piece = (doc_ids[tokens.first + row], at - first, length, checksum, end - first)
                        if length == window:
                            close([piece], window)
                        else:
                            windows.place(piece, length)
                yield closed()
        # What is still open stays marked as such: its fill is negative until it has been merged.
        before = len(rows)
        windows.close_all()
        rows[before:] = [(*row[:-1], -row[-1]) for row in rows[before:]]
        yield closed()

    def merge(leftovers: pd.DataFrame) -> pd.DataFrame:
        merged: list[pd.DataFrame] = []

        def close(parts: list[pd.DataFrame], _: int) -> None:
            offset = 0
            for part in parts:
                length = int(part["length"].sum())
                sequence_id = parts[0]["sequence_id"].iloc[0]
                merged.append(part.assign(sequence_id=sequence_id, offset=part["offset"] + offset, filled=length))
                offset += length

        windows = OpenWindows(window, len(leftovers), close)
        parts = [part for _, part in leftovers.groupby("sequence_id")]
        for part in sorted(parts, key=lambda p: (-p["length"].sum(), p["sequence_id"].iloc[0])):
            windows.place(part, int(part["length"].sum()))
        windows.close_all()
        return pd.concat(merged)[_COLUMNS]

    pieces = stage(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(fill, _SQL), "packing")
    leftovers = pieces.where("filled < 0")
    groups = 1 + leftovers.select("sequence_id").distinct().count() // MERGED_AT_ONCE
    merged = leftovers.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInPandas(merge, _SQL)
    return pieces.where("filled > 0").unionByName(merged).drop("filled")
