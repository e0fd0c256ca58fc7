"""Token ids of a corpus as Arrow files of equal-length sequences.

The ids of all documents, in ascending ``doc_id`` order, are laid end to end and
cut into sequences. Each record batch holds fixed-size lists, so a reader maps
the file into memory and takes any sequence and its mask without copying.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.object_files import new_file, one_task_each, open_folder
from opsledger.llm.staging import stage
from opsledger.llm.tokenization import worker_encoder

BATCH_SEQUENCES = 512
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, vocab_size: int) -> pa.Schema:
    """``ids`` take two bytes each where the vocabulary allows; ``mask`` is false on padding."""
    id_type = pa.uint16() if vocab_size <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


def _batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    length, id_type = schema.field("ids").type.list_size, schema.field("ids").type.value_type
    padded = np.zeros(-(-len(ids) // length) * length, id_type.to_pandas_dtype())
    padded[: len(ids)] = ids
    columns = (pa.array(padded), pa.array(np.arange(len(padded)) < len(ids)))
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(c, length) for c in columns], schema=schema)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write the ids below ``folder``.

    A null text has the end id alone; rows without ``doc_id`` come first. Every file
    of sequences has a companion that lists its documents and their numbers of ids.
    Only the last sequence of a file is padded. Returns one row per file:
    ``ids_file``, ``documents_file``, ``first_doc`` and ``n_tokens``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file, end_id)
        schema = sequence_schema(sequence_length, encoder.vocab_size)
        full = BATCH_SEQUENCES * sequence_length
        batch = next(batches, None)
        if batch is None:
            return
        first_doc = batch.column(0)[0].as_py() if len(batch) else None
        system, path = open_folder(folder)
        ids_file, documents_file = new_file(path, ".ids.arrow"), new_file(path, ".documents.arrow")
        total, waiting, held = 0, [], 0
        with (
            system.open_output_stream(ids_file) as ids_out,
            system.open_output_stream(documents_file) as documents_out,
            pa.ipc.new_file(ids_out, schema) as ids_writer,
            pa.ipc.new_file(documents_out, DOCUMENTS) as documents_writer,
        ):
            while batch is not None:
                counts = []
                for tokens in encoder.encode(batch.column(1)):
                    counts.append(np.diff(tokens.bounds))
                    waiting.append(tokens.ids)
                    held += len(tokens.ids)
                    if held >= full:
                        joined = np.concatenate(waiting)
                        whole = held // full * full
                        for start in range(0, whole, full):
                            ids_writer.write_batch(_batch(joined[start : start + full], schema))
                        total, waiting, held = total + whole, [joined[whole:]], held - whole
                if counts:
                    columns = [batch.column(0), pa.array(np.concatenate(counts))]
                    documents_writer.write_batch(pa.record_batch(columns, schema=DOCUMENTS))
                batch = next(batches, None)
            if held:
                ids_writer.write_batch(_batch(np.concatenate(waiting), schema))
        row = {"ids_file": ids_file, "documents_file": documents_file, "first_doc": first_doc, "n_tokens": total + held}
        yield pa.RecordBatch.from_pylist([row])

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    schema = "ids_file string, documents_file string, first_doc bigint, n_tokens bigint"
    return stage(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, schema), "token_files")


def read_sequence(source: pa.NativeFile, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the mask of sequence ``number`` of an open file of sequences, counted from 0.

    Of a memory-mapped file (``pyarrow.memory_map``) the ids are a view into the file;
    the mask is unpacked from bits.
    """
    if number < 0:
        raise IndexError(f"no sequence {number}")
    reader = pa.ipc.open_file(source)
    # All batches but the last are full.
    batch, row = divmod(number, BATCH_SEQUENCES)
    if batch >= reader.num_record_batches or row >= len(sequences := reader.get_batch(batch)):
        raise IndexError(f"no sequence {number}")
    ids, mask = (sequences.column(name)[row].values for name in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document, computed from the ids in the files that ``write_token_files`` reported.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` its own
    number with the end id, and ``ids_crc32`` the CRC-32 of its ids as little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for ids_file, documents_file, start in (row.values() for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(documents_file) as source, system.open_input_file(ids_file) as ids_source:
                reader = pa.ipc.open_file(ids_source)
                flat = (reader.get_batch(i).column(0).flatten().to_numpy() for i in range(reader.num_record_batches))
                ids = np.zeros(0, np.uint16)
                documents = pa.ipc.open_file(source)
                for number in range(documents.num_record_batches):
                    batch = documents.get_batch(number)
                    checksums = []
                    for count in batch.column(1).to_pylist():
                        checksum = 0
                        while count > len(ids):
                            checksum = zlib.crc32(ids.astype("<u4"), checksum)
                            count -= len(ids)
                            ids = next(flat)
                        checksums.append(zlib.crc32(ids[:count].astype("<u4"), checksum))
                        ids = ids[count:]
                    counts = batch.column(1).to_numpy()
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(starts), batch.column(1), pa.array(checksums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # A window over one row per file, not per document.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    placed = stage(files.select("ids_file", "documents_file", start), "token_files")
    return one_task_each(placed).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
