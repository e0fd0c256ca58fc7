"""Corpus operators on small made-up texts, against plain Python versions of what they promise."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from opsledger.llm import jaccard_join, language, quality, sharding
from opsledger.llm.components import connected_components
from opsledger.llm.decontamination import edit_distance_within, find_leaks
from opsledger.llm.exact_dedup import DigestIndex
from opsledger.llm.jaccard_join import link_similar, similar_pairs
from opsledger.llm.line_templates import drop_recurring_lines
from opsledger.llm.packing import pack
from opsledger.llm.sharding import balanced_shards, difference
from opsledger.llm.token_files import read_sequence, read_token_files, write_token_files
from opsledger.llm.warc import find_revisits, read_archive, read_archives, write_archive, write_archives

WORDS = "alpha beta gamma delta eps zeta eta theta iota kappa lam mu nu xi omi pi rho sigma tau phi chi psi".split()
SCHEMA = "doc_id bigint, text string"


def sentence(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


# Nulls, empty and blank texts, repeated rows, a missing id, runs of spaces, symbols and a long text.
ODD = [
    (1, None), (2, ""), (3, "   "), (4, "a  b   c \n\n d"), (4, "a  b   c \n\n d"), (None, "no id"), (7, "é, è!  Ω <|endoftext|>"),
    (8, sentence(8, 3000)), (9, sentence(9, 60)), (10, sentence(9, 60)), (11, sentence(9, 59)), (12, " \x1c. x\x1cb"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "extra") for row in ODD], SCHEMA + ", size string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(rows):
    return sorted(rows, key=str)


def test_exact_dedup_keeps_the_newest_and_remembers_texts(spark, odd, empty, scratch_dir):
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", f"{scratch_dir}/index", 4)
    assert index.admit(empty).count() == 0
    rows = index.admit(odd).collect()
    assert len(rows) == len(ODD)
    keep = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows}
    assert {(1, 2, 2, False), (2, 2, 2, True), (9, 10, 2, False), (10, 10, 2, True), (4, 4, 2, True), (11, 11, 1, True)} <= keep
    assert hashlib.sha256(b"").hexdigest() in {r.text_sha256 for r in rows}
    later = index.admit(spark.createDataFrame([(50, ""), (51, "new text")], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(50, 2, False), (51, 51, True)}
    assert by_text(index.admit(odd).collect()) == by_text(rows)


def test_token_files_hold_the_ids_of_the_plain_tokenizer(odd, empty, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    files = write_token_files(odd, scratch_dir, file, end_id=1, sequence_length=16)
    found = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(files, scratch_dir).collect())
    start, wanted = 0, []
    for doc_id, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.append((start, doc_id, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert found == wanted
    assert read_token_files(write_token_files(empty, scratch_dir, file, 1), scratch_dir).count() == 0


def test_single_sequences_are_read_without_copying(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = sentence(5, 9000)
    ids = [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, 1]
    [written] = write_token_files(spark.createDataFrame([(1, text)], SCHEMA), scratch_dir, file, 1, sequence_length=16).collect()
    last, rest = divmod(len(ids) - 1, 16)
    assert last > 512 and rest < 15
    with pa.memory_map(written.ids_file) as source:
        before = pa.total_allocated_bytes()
        for number in (0, 511, 512, last):
            found, mask = read_sequence(source, number)
            wanted = ids[16 * number : 16 * number + 16]
            assert found[mask].tolist() == wanted and mask.tolist() == [i < len(wanted) for i in range(16)]
            assert not found.flags.owndata
        assert pa.total_allocated_bytes() - before < 10_000
        with pytest.raises(IndexError):
            read_sequence(source, last + 1)


def test_packing_covers_every_id_once_without_gaps(odd, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    pieces = pack(odd, file, end_id=0, window=64, open_windows=2).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 64
    lengths = sorted(len(plain.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in ODD)
    assert pieces["length"].sum() == sum(lengths)
    long = pieces[pieces["doc_id"] == 8].sort_values("start")
    assert (long["start"] == long["length"].cumsum() - long["length"]).all() and long["length"].sum() == lengths[-1]
    assert pack(empty, file, 0).count() == 0


def test_packed_ids_are_those_of_the_plain_tokenizer_whatever_the_white_space(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    spaces = [" ", "  ", "\n", "\n\n", "\n\n\n", "\t", " \n", "\r\n", "\xa0", "\u3000"]
    draws = np.random.default_rng(0)
    rows = [(i, "".join(draws.choice(WORDS) + draws.choice(spaces) for _ in range(1 + i % 9))) for i in range(500)]
    rows += [(500, "\n"), (501, "\n\n\n"), (502, "  \xa0 \xa0\r\n\u2028\t")]
    pieces = pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), file, end_id=0).collect()
    wanted = {i: zlib.crc32(np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4")) for i, text in rows}
    assert {r.doc_id: r.ids_crc32 for r in pieces} == wanted


def test_lines_that_an_earlier_document_holds_go(spark, odd, empty):
    rows = [
        (1, "the very same words in a line\nshort line\nonly here and nowhere else at all"),
        (2, "the very  same words in a line \nshort line"),
        (3, "the very same words in this line\nthe very same words in this line"),
    ]
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[0][1] and found[1].dropped_lines == []
    assert found[2].text == "short line" and found[2].dropped_lines == [0]
    assert found[3].text == rows[2][1]
    kept = drop_recurring_lines(odd)
    assert kept.count() == len(ODD) and kept.where("doc_id = 1 and text is null").count() == 1
    assert drop_recurring_lines(empty).count() == 0


def test_sentences_that_resemble_others_stay(spark):
    # Clean sentences, tables and steps made up for the test. Each resembles those of other documents.
    ends = ["beach", "shop", "cinema", "dentist"]
    texts = [
        f"I went to the {ends[i % 4]}\nThe capital of this country is {WORDS[i % 22]}\n"
        f"Step {i} add {i * 7} g of sugar to the bowl\n{i} 20 {i}00 4.5 6\nNorth {i} 11 12 {i} 14 15 16 17 18 19 20"
        for i in range(200)
    ]
    found = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    for row in found:
        earlier = {line for text in texts[: row.doc_id] for line in text.split("\n")}
        assert row.text.split("\n") == [line for line in texts[row.doc_id].split("\n") if line not in earlier]


def test_log_lines_of_very_many_documents_go(spark):
    # Made-up log lines: a number, a time and two words in a row vary. The last document repeats one template often.
    logs = [f"2024-01-01 10:{i % 60} the server {i} has closed the connection to client {WORDS[i % 22]} after it was idle" for i in range(60)]
    many = [f"on day {i} the clerk wrote a short note about the harbour and its boats" for i in range(80)]
    rows = [(i, f"{log}\n{sentence(i, 30)}") for i, log in enumerate(logs)] + [(90, "\n".join(many)), (91, many[5].replace("5", "500"))]
    found = {r.doc_id: r.dropped_lines for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: [], **{i: [0] for i in range(1, 60)}, 90: [], 91: []}
    stricter = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), min_documents=61)
    assert stricter.where("size(dropped_lines) > 0").count() == 0


def test_archives_return_every_payload(spark, scratch_dir):
    page = "<p>" + sentence(1, 400) + "</p>"
    rows = [(1, "http://a", page), (2, None, page), (3, "http://c", "tiny"), (4, "http://d", "tiny"), (5, "http://e", None), (None, "x", "é" * 600)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages, scratch_dir), scratch_dir).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: None}
    for page_id, _, html in rows:
        content, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
        assert row.payload == (None if page_id == 1 else content)
    assert find_revisits(pages.limit(0)).count() == 0


def test_a_damaged_archive_is_refused():
    out = io.BytesIO()
    # Made-up record whose header promises more than follows.
    write_archive(out, [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"], [])
    with pytest.raises(ValueError, match="not as long"):
        list(read_archive(io.BytesIO(out.getvalue())))
    with pytest.raises(ValueError, match="dictionary"):
        list(read_archive(io.BytesIO(b"\0" * 20)))


def test_archives_of_other_writers_are_read():
    # Made-up records of a crawler: fields in another order and case, no page numbers, a dictionary that is compressed.
    page = b"<p>hello</p>" * 20
    digest = base64.b32encode(hashlib.sha1(page).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\ncontent-length: %d\r\nServer: x\r\n\r\n" % len(page)
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n"
    blocks = [
        ("warcinfo", "application/warc-fields", "", b"software: crawler"),
        ("response", "application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}\r\n", http + page),
        ("revisit", "application/http", f"WARC-Payload-Digest: sha1:{digest}\r\n", http),
        ("response", "application/http", f"WARC-Payload-Digest: sha1:{digest}\r\n", chunked),
    ]
    records = [
        f"WARC/1.0\r\ncontent-length:{len(block)}\r\n{more}WARC-Record-ID: <urn:uuid:{i}>\r\nWARC-Type: {kind}\r\n"
        f"Content-Type: {content_type}\r\n\r\n".encode() + block + b"\r\n\r\n"
        for i, (kind, content_type, more, block) in enumerate(blocks)
    ]
    plain = io.BytesIO()
    write_archive(plain, records, [])
    length = struct.unpack("<I", plain.getvalue()[4:8])[0]
    dictionary = zstandard.compress(plain.getvalue()[8 : 8 + length])
    archive = plain.getvalue()[:4] + struct.pack("<I", len(dictionary)) + dictionary + plain.getvalue()[8 + length :]
    found = list(read_archive(io.BytesIO(archive)))
    assert [(r.record_type, r.page_id, r.payload_bytes) for r in found] == [
        ("warcinfo", None, 17), ("response", None, len(page)), ("revisit", None, len(page)), ("response", None, 15),
    ]
    assert found[1].payload == page and found[2].payload is None and found[2].payload_digest == found[1].payload_digest


@pytest.mark.parametrize("compared_at_once", [500_000, 400])
def test_similar_documents_match_brute_force(spark, odd, empty, monkeypatch, compared_at_once):
    monkeypatch.setattr(jaccard_join, "COMPARED_AT_ONCE", compared_at_once)
    texts = [sentence(i // 6, 40 + i // 6 * 7).split() for i in range(60)]
    for i, words in enumerate(texts):
        words[-(i % 6) :] = ["changed"] * (i % 6)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(d + 100, t) for d, t in ODD if d is not None]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    ids = [row[0] for row in rows]
    place = list(ids)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                place = [min(place[i], place[j]) if p in (place[i], place[j]) else p for p in place]
    found = link_similar(spark.createDataFrame(rows, SCHEMA), words=4, percent=85).collect()
    assert by_text((r.doc_id, r.n_shingles, r.component_id) for r in found) == by_text(
        zip(ids, map(len, sets), place, strict=True)
    )
    assert link_similar(odd).count() == len(ODD) and link_similar(empty).count() == 0


def test_large_families_are_joined_across_tasks(spark, monkeypatch):
    base = sentence(1, 120).split()
    # Each text is close to the next one only, but for some that are close to none.
    rows = [(i, " ".join(base[3 * i % 60 :] + [f"end{j}" for j in range(3 * i % 60)])) for i in range(20)]
    rows += [(100 + i, " ".join(base[:60] + [f"own{i}-{j}" for j in range(60)])) for i in range(10)]
    whole = {tuple(r) for r in link_similar(spark.createDataFrame(rows, SCHEMA), words=4, percent=80).collect()}
    monkeypatch.setattr(jaccard_join, "COMPARED_AT_ONCE", 300)
    divided = {tuple(r) for r in link_similar(spark.createDataFrame(rows, SCHEMA), words=4, percent=80).collect()}
    assert divided == whole and {r[2] for r in whole} == {0, *range(100, 110)}


def test_similar_sets_get_as_many_links_as_connect_them():
    sets = [np.arange(start, start + 100) for start in (0, 1, 2, 500, 501)] + [np.arange(3, 103)] * 200
    assert len(similar_pairs(sets, 80)) == len(sets) - 2


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


def test_leaks_are_found_after_edits(spark, odd, empty):
    item = " ".join(f"{w}{i}" for i, w in enumerate(WORDS[:20]))
    words = item.split()
    edited = " ".join([*words[:5], "inserted", *words[6:15], *words[16:]])
    rows = [(1, "before it. " + item.upper() + ", after"), (2, "x y " + edited + " z"), (3, " ".join(words[:12])), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 0), (2, 7, 2)]
    assert find_leaks(odd, items).count() == 0 and find_leaks(empty, items).count() == 0
    assert edit_distance_within(np.array([1, 2, 3]), np.array([9, 1, 3, 9])) == 1


@pytest.mark.parametrize("length", [15, 38, 56, 100])
def test_leaks_are_found_wherever_the_edits_are(spark, length):
    edits, half = length // 5, length // 2
    items = [[f"w{number}x{i}" for i in range(length)] for number in range(20)]
    rows = []
    for number, words in enumerate(items):
        changed = np.random.default_rng(number).choice(half, edits, replace=False)
        crowded = ["changed" if i in changed else word for i, word in enumerate(words)]
        evenly = ["changed" if i % 5 == 4 else word for i, word in enumerate(words)]
        around = [f"other{i}" for i in range(30)]
        rows += [
            (number, words[edits:] + around),
            (100 + number, around + words[:-edits]),
            (200 + number, around + crowded + around),
            (300 + number, around + evenly + around),
            (400 + number, words[edits + 1 :] + around),
        ]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = {tuple(r) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(kind + number, number, edits) for kind in (0, 100, 200, 300) for number in range(20)}


def test_short_items_and_scripts_without_spaces_leak_too(spark):
    chinese = "水在标准大气压下的沸点是多少摄氏度"
    items = [(1, "Who wrote Hamlet?"), (2, chinese), (3, "最高的山"), (4, "...")]
    rows = [
        (1, "asked: who wrote hamlet"), (2, "who never wrote hamlet"), (3, "问题" + chinese + "答案"),
        (4, chinese.replace("标准", "普通")), (5, "世界最高的山 is high"), (6, "世界最高大的山"), (7, "最高"), (8, "的山"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, SCHEMA).coalesce(1), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0), (3, 2, 0), (4, 2, 2), (5, 3, 0)]


def test_shards_are_balanced_and_keep_equal_texts_together(spark, odd, empty):
    rows = [(i, sentence(i % 150, 5 + i % 90)) for i in range(300)] + ODD
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA), shards=4, slices=3).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.sum() == sum(len((text or "").encode()) + 8 for _, text in rows)
    assert sizes.max() - sizes.min() <= 8000
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    assert balanced_shards(odd).count() == len(ODD) and balanced_shards(empty).count() == 0


def test_very_many_partial_partitions_are_combined_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COMBINED_AT_ONCE", 4)
    rows = [(i, sentence(i, 5 + i % 90)) for i in range(600)]
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA), shards=4, slices=20).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sorted(found["doc_id"]) == list(range(600)) and sizes.max() - sizes.min() <= 400


def test_columns_with_clashing_names_pass_through(spark):
    rows = spark.createDataFrame([(1, "some words", 7, 8, "x")], "doc_id bigint, text string, Score int, `a.b` int, lang string")
    model = language.train(rows)
    assert language.predict(rows, model).drop("score").collect()[0].asDict() == {"doc_id": 1, "a.b": 8, "lang": "x", "lang_pred": "x"}
    judge = quality.train(rows, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    for scored in (quality.score(rows, judge), quality.score(rows, None)):
        assert scored.columns == ["doc_id", "text", "a.b", "lang", "score"] and scored.count() == 1


def test_differencing_beats_a_plain_deal():
    sizes = np.random.default_rng(0).integers(1, 1000, 200)
    _, places = difference([np.array([size, 0, 0, 0, 0]) for size in sizes])
    totals = np.bincount([int(p[0]) for p in places], sizes, 5)
    assert totals.max() - totals.min() <= 5


def test_language_and_quality_on_held_out_documents(spark, tables_medium, odd, empty):
    documents = spark.read.parquet(f"{tables_medium}/documents.parquet")
    labels = spark.read.parquet(f"{tables_medium}/labels.parquet")
    model = language.train(documents.where("doc_id % 4 != 0"))
    found = language.predict(documents.where("doc_id % 4 = 0").select("doc_id", "text", "lang"), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert {r.doc_id for r in language.predict(odd, model).where("lang_pred = 'und'").collect()} == {1, 2, 3}
    judge = quality.train(documents, labels.where("doc_id % 3 != 0"))
    held_out = quality.score(documents, judge).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((held_out["score"] >= 0.5) == (held_out["quality"] == 1)).mean() > 0.95
    assert quality.score(odd, judge).where("score between 0 and 1").count() == len(ODD)
    assert quality.score(empty, judge).count() == 0 and quality.train(empty, labels) is None
