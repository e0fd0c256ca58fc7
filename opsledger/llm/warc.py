"""Web archives with one Zstandard frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the compression dictionary.
Each following frame is one WARC record, so a reader can start at any of them.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.object_files import new_file, one_task_each, open_folder
from opsledger.llm.staging import stage

# Frame type that the format reserves for the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_START = struct.pack("<I", 0xFD2FB528)
DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    html: str | None
    digest: str
    refers_to: int | None


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _encode_record(page: Page, date: str) -> bytes:
    payload = (page.html or "").encode()
    revisit = page.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(page.digest)).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page.page_id is None else page.page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page.url is not None:
        headers.append("WARC-Target-URI: " + "".join(page.url.splitlines()))
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{page.refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, first: list[bytes], rest: Iterable[bytes]) -> int:
    """Write encoded records to ``out``; the dictionary is trained on ``first``. Returns their number."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too few or too short records to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES] or b"\0" * 8, zstandard.DICT_TYPE_RAWCONTENT)
    content = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for records in (first, rest):
        for record in records:
            out.write(compressor.compress(record))
            count += 1
    return count


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.removeprefix(" ") for name, _, value in lines}


def _stated_sha1(fields: dict[str, str]) -> str | None:
    """The payload's SHA-1 in hex if the record states one, in Base32 or hex."""
    algorithm, _, value = fields.get("warc-payload-digest", "").strip().partition(":")
    if algorithm.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _page_number(uri: str) -> int | None:
    number = uri.strip().removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.isdecimal() else None


def _decode_record(raw: bytes) -> Record:
    """A record of any type. What is not an HTTP message is all payload.

    Cut and chunked payloads are returned as stored, as their length and digest are those of other bytes.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError(f"not a WARC record: {head[:40]!r}")
    fields, payload, http = _fields(head), rest[:-4], {}
    if rest[-4:] != b"\r\n\r\n" or len(payload) != int(fields.get("content-length", -1)):
        raise ValueError(f"{fields.get('warc-record-id')}: the block is not as long as its header says")
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
    record_type, stated = fields.get("warc-type", "").strip(), _stated_sha1(fields)
    length, digest = int(http.get("content-length", len(payload))), stated
    if record_type != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
        as_stored = "warc-truncated" in fields or "transfer-encoding" in http
        if not as_stored and (len(payload) != length or stated not in (None, digest)):
            raise ValueError(f"{fields.get('warc-record-id')}: the payload does not match its length and digest")
        length = len(payload)
    return Record(
        _page_number(fields.get("warc-record-id", "")), fields.get("warc-target-uri"), record_type,
        _page_number(fields.get("warc-refers-to", "")), length, digest, None if record_type == "revisit" else payload,
    )


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one frame at a time. A damaged header, length or digest raises ``ValueError``."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    content = source.read(length)
    if content.startswith(_FRAME_START):  # the dictionary may be compressed itself
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    trained = content[:4] == struct.pack("<I", 0xEC30A437)
    kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, kind))
    chunk = source.read(_CHUNK)
    while chunk:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not chunk:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(chunk))
            chunk = frame.unused_data if frame.eof else source.read(_CHUNK)
        chunk = chunk or source.read(_CHUNK)
        yield _decode_record(b"".join(parts))


def find_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``digest`` (SHA-1 of the payload) and ``refers_to``.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id keeps its payload and the others refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    groups = pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
    shared = stage(groups.agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc")
    refers_to = F.when(F.col("page_id") != F.col("newest"), F.col("newest"))
    return pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives below ``folder``; returns their names and record counts.

    Null html is an empty payload. Each task writes archives of up to about 1 GB of records.
    All records are dated with the time of this call.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        records = (_encode_record(Page(*row), date) for b in batches for row in zip(*(c.to_pylist() for c in b), strict=True))
        for record in records:
            first, size = [record], len(record)

            def more(limit: int) -> Iterator[bytes]:
                nonlocal size
                while size < limit and (following := next(records, None)) is not None:
                    size += len(following)
                    yield following

            first += more(DICTIONARY_SAMPLE_BYTES)
            name = new_file(path, ".warc.zst")
            with system.open_output_stream(name) as out:
                count = write_archive(out, first, more(ARCHIVE_BYTES))
            yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])

    return stage(find_revisits(pages, min_bytes).mapInArrow(write, "file string, records bigint"), "warc")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives that ``archives`` names in ``file``, such as those of ``write_archives``.

    Records that others wrote have no ``page_id``.

    ``payload`` is null for revisits, whose ``payload_bytes`` and ``payload_digest``
    are still those of the full payload. Without ``with_payload`` it is checked but not returned.
    """
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
    schema += ", payload binary" * with_payload
    fields = Record._fields if with_payload else Record._fields[:-1]
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    arrow = pa.schema([(name, kinds.get(name, pa.string())) for name in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(name) as source:
                for record in read_archive(source):
                    rows.append({f: getattr(record, f) for f in fields})
                    size += record.payload_bytes * with_payload + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return one_task_each(archives.select("file")).mapInArrow(read, schema)
