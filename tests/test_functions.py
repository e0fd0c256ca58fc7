"""Column functions against brute-force Python versions, on generated inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsledger.functions.formatting import plain_double_text
from opsledger.functions.lines import split_fields
from opsledger.functions.numbers import parse_measurement
from opsledger.sources.text import read_lines_with_position
from opsledger.sources.topics import TOPIC_SCHEMA, read_topic

SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "5")), deadline=None,
                    suppress_health_check=list(HealthCheck))


def split_like_export_reader(line: str) -> list[str]:
    """Split on every comma, then drop trailing empty fields (an empty line keeps one field)."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet="ab ,\t\"", max_size=12), min_size=1, max_size=60))
def test_split_fields_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"))).collect()]
    assert got == [split_like_export_reader(s) for s in lines]


MEASUREMENT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def measurement_like_reader(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if t in ("NaN", "Infinity", "-Infinity") or MEASUREMENT.fullmatch(t):
        return float(t)
    return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+- \tNaInfity", max_size=10)), min_size=1, max_size=80))
def test_parse_measurement_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(parse_measurement(F.col("s"))).collect()]
    for text, value in zip(texts, got):
        expected = measurement_like_reader(text)
        if expected is None or value is None:
            assert expected is None and value is None, text
        elif math.isnan(expected):
            assert math.isnan(value), text
        else:
            assert value == expected, text


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=80))
def test_plain_double_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for v, text in zip(values, [r[0] for r in df.select(plain_double_text(F.col("x"))).collect()]):
        assert "E" not in text and "e" not in text and "." in text, text
        assert float(text) == v, (v, text)


def test_lines_keep_file_positions(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "crlf.csv"), "w", newline="") as f:
        f.write("a\r\nb\r\n\r\nc")
    with open(os.path.join(folder, "empty.csv"), "w"):
        pass
    with open(os.path.join(folder, "plain.csv"), "w") as f:
        f.write("x\n\ny\n")
    rows = read_lines_with_position(spark, folder).collect()
    got = sorted((os.path.basename(r["source_file"]), r["line_no"], r["value"]) for r in rows)
    assert got == [("crlf.csv", 1, "a"), ("crlf.csv", 2, "b"), ("crlf.csv", 3, ""), ("crlf.csv", 4, "c"),
                   ("plain.csv", 1, "x"), ("plain.csv", 2, ""), ("plain.csv", 3, "y")]
    assert len({r["line_id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("piece_bytes", [7, 64, 10_000])
def test_line_numbers_do_not_depend_on_the_pieces(spark, scratch_dir, piece_bytes):
    draws = random.Random(piece_bytes)
    text = "".join(draws.choice(["a", "b ", "é", "\u2028", '"', "\n", "\r", "\r\n"]) for _ in range(400))
    with open(os.path.join(scratch_dir, "large.csv"), "w", newline="", encoding="utf-8") as f:
        f.write(text)
    settings = {"spark.sql.files.maxPartitionBytes": piece_bytes, "spark.sql.files.openCostInBytes": 0}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = read_lines_with_position(spark, scratch_dir)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    wanted = re.split("\r\n|\r|\n", text)
    wanted = wanted if wanted[-1] else wanted[:-1]
    assert sorted((r["line_no"], r["value"]) for r in rows.collect()) == list(enumerate(wanted, 1))


def test_lines_are_numbered_without_gathering_a_piece_in_one_task(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "large.csv"), "w") as f:
        f.writelines(f"{i}\n" for i in range(1000))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = read_lines_with_position(spark, scratch_dir).select("line_no", "value")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["line_no"], r["value"]) for r in rows.collect())
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert got == [(i + 1, str(i)) for i in range(1000)]


def test_topic_records_read_as_a_table(spark, tables_small):
    records = read_topic(spark, path=os.path.join(tables_small, "text_messages.parquet"))
    assert records.schema == TOPIC_SCHEMA
    assert records.count() > 0


ALLOWED_KEYS = ("userId", "amount", "timestamp")


class _Object(list):
    """Key/value pairs of a decoded JSON object, in order (repeats kept)."""


def _reject_constant(name):
    raise ValueError(name)


def decode_like_strict_reader(value: str | None):
    """The decoding rules written directly in Python: (reason, user_id, amount, timestamp)."""
    if value is None or value == "":
        return ("empty", None, None, None)
    try:
        parsed = json.loads(value, object_pairs_hook=_Object, parse_constant=_reject_constant)
    except ValueError:
        return ("malformed", None, None, None)
    if not isinstance(parsed, _Object):
        return ("malformed", None, None, None)
    fields = dict(parsed)
    if any(k not in ALLOWED_KEYS for k, _ in parsed) or any(isinstance(v, (list, _Object)) for v in fields.values()):
        return ("schema", None, None, None)
    amount = fields.get("amount")
    if isinstance(amount, str):
        amount = float(amount) if re.fullmatch(r"[0-9]+(\.[0-9]+)?|NaN", amount) else None
    elif isinstance(amount, bool):
        amount = None
    if amount is None:
        return ("amount", None, None, None)
    user = fields.get("userId")
    return (None, None if user is None else str(user), float(amount), fields.get("timestamp"))


scalar_user = st.one_of(st.none(), st.sampled_from(["u1", "a b", "é=,"]), st.integers(0, 99999))
scalar_amount = st.one_of(st.none(), st.integers(0, 30000), st.sampled_from(["15000", "NaN", "abc", "10000.01"]),
                          st.floats(0, 30000, allow_nan=False).map(lambda x: round(x, 2)))
pair = st.one_of(
    st.tuples(st.just("userId"), scalar_user),
    st.tuples(st.just("amount"), scalar_amount),
    st.tuples(st.just("timestamp"), st.one_of(st.none(), st.sampled_from(["2024-01-01T10:00:00Z", "2024-02-30"]))),
    st.tuples(st.sampled_from(["userid", "currency"]), st.just("x")),
    st.tuples(st.just("amount"), st.just({"v": 1})),
)


def render(pairs, corruption, cut):
    body = "{" + ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in pairs) + "}"
    if corruption == "truncate":
        return body[: max(1, cut % len(body))]
    if corruption == "quotes":
        return body.replace('"', "'")
    if corruption == "array":
        return "[" + body + "]"
    if corruption == "trailing":
        return body + " x"
    if corruption == "glued":
        return body + body
    if corruption == "comma":
        return body + "," + body
    return body


# Payloads made up for the test, many deliberately broken.
payload = st.builds(
    render,
    st.lists(pair, max_size=5),
    st.sampled_from(["none", "none", "none", "truncate", "quotes", "array", "trailing", "glued", "comma"]),
    st.integers(0, 1000),
)


@settings(max_examples=int(os.environ.get("DECODE_EXAMPLES", "10")), deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(payload, st.sampled_from(["", "null", "[]", "7"])), min_size=1, max_size=80))
def test_transaction_decoding_matches_brute_force(spark, values):
    from opsledger.functions.json_records import decode_transactions

    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = decode_transactions(df).select("reason", "user_id", "amount", "timestamp").collect()
    for value, row in zip(values, rows):
        expected = decode_like_strict_reader(value)
        got = (row["reason"], row["user_id"], row["amount"], row["timestamp"])
        if expected[0] is not None:
            assert got[0] == expected[0], value
            continue
        assert got[0] is None and got[1] == expected[1] and got[3] == expected[3], value
        assert (math.isnan(got[2]) and math.isnan(expected[2])) or got[2] == expected[2], value


def day_like_incident_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    try:
        parsed = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if len(text) > 10 else "%Y-%m-%d")
    except ValueError:
        return None
    return parsed.date()


date_text = st.builds(
    lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}" + (f" {t[0]:02d}:{t[1]:02d}:{t[2]:02d}" if t else ""),
    st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32),
    st.one_of(st.none(), st.tuples(st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))),
)


@SETTINGS
@given(st.lists(st.one_of(date_text, st.none(), st.sampled_from(["N/A", "", " 2023-01-01", "01/02/2023"])),
                min_size=1, max_size=80))
def test_incident_day_matches_brute_force(spark, texts):
    from opsledger.functions.dates import day_from_text

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(day_from_text(F.col("t"))).collect()]
    assert got == [day_like_incident_rule(t) for t in texts]


def instant_like_strict_rule(text):
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"
    if text is None or not re.fullmatch(pattern, text):
        return None
    base, _, rest = text.partition(".") if "." in text else (text[:19], "", text[19:])
    fraction = ""
    if "." in text:
        fraction = re.match(r"[0-9]+", rest).group(0)
        zone = rest[len(fraction):]
    else:
        zone = rest
    try:
        stamp = dt.datetime.fromisoformat(base[:19] + ("+00:00" if zone == "Z" else zone))
    except ValueError:
        return None
    micros = int((fraction + "000000")[:6]) if fraction else 0
    return stamp.astimezone(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(microseconds=micros)


instant_text = st.builds(
    lambda day, t, frac, zone: f"{day}T{t[0]:02d}:{t[1]:02d}:{t[2]:02d}{frac}{zone}",
    st.sampled_from(["2024-01-01", "2024-02-29", "2023-02-29", "2024-12-31", "1969-12-31"]),
    st.tuples(st.integers(0, 24), st.integers(0, 60), st.integers(0, 60)),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567", ".123456789", "."]),
    st.sampled_from(["Z", "+01:00", "-05:30", "+14:00", "", "+1:00", "z"]),
)


@SETTINGS
@given(st.lists(st.one_of(instant_text, st.none(), st.just("2024-01-01")), min_size=1, max_size=80))
def test_iso_instant_matches_brute_force(spark, texts):
    from opsledger.functions.dates import parse_iso_instant

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_instant(F.col("t"))).collect()]
    expected = [instant_like_strict_rule(t) for t in texts]
    for text, g, e in zip(texts, got, expected):
        assert g == e, text
