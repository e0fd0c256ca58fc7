from __future__ import annotations

import datetime as dt
import json
import statistics

import numpy as np
from pyspark.sql import functions as F

from opsledger.plans import alerts
from tests.conftest import make_messages

BASE = {"userId": "u", "amount": 15000, "timestamp": "2024-01-01T10:00:00Z"}
NOW = dt.datetime(2025, 6, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
NOW_MS = int(dt.datetime(2025, 6, 1, 12, 0, 0, 123000, tzinfo=dt.timezone.utc).timestamp() * 1000)


def variant(**change):
    body = dict(BASE)
    for k, v in change.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


# Payloads made up for the test, many deliberately broken:
# (payload, alert?, detect reject reason, stored epoch ms or None when the store drops it)
CASES = [
    (variant(), True, None, 1704103200000),
    (variant(amount=10000), False, None, 1704103200000),
    (variant(amount=10000.01), True, None, 1704103200000),
    (variant(amount="15000", userId=7), True, None, 1704103200000),
    (variant(amount=...), False, "amount", 1704103200000),
    (variant(amount=None), False, "amount", 1704103200000),
    (variant(amount="NaN"), False, None, None),
    (variant(amount="lots"), False, "amount", None),
    (variant(extra=1), False, "schema", None),
    ('{"userid":"u","amount":15000}', False, "schema", None),
    (variant(amount={"v": 1}), False, "schema", None),
    ("{'userId':'u','amount':15000}", False, "malformed", None),
    ("[1,2]", False, "malformed", None),
    ("null", False, "malformed", None),
    ('{"userId":"u","amount":150', False, "malformed", None),
    ("not json", False, "malformed", None),
    ("", False, "empty", None),
    (None, False, "empty", None),
    (variant(timestamp=...), True, None, NOW_MS),
    (variant(timestamp=None), True, None, NOW_MS),
    (variant(timestamp="2024-01-01T10:00:00"), True, None, None),
    (variant(timestamp="2024-02-30T10:00:00Z"), True, None, None),
    (variant(timestamp="2024-01-01"), True, None, None),
    (variant(timestamp="2024-01-01T11:00:00+01:00"), True, None, 1704103200000),
    (variant(timestamp="2024-01-01T10:00:00.123999Z"), True, None, 1704103200123),
    ('{"userId":"a","userId":"b","amount":20000}', True, None, NOW_MS),
    ('{\n  "timestamp": "2024-01-01T10:00:00Z",\n  "amount": 12000.5,\n  "userId": "p q"\n}', True, None, 1704103200000),
]


def test_store_rules(spark):
    msgs = make_messages(spark, [c[0] for c in CASES])
    points = alerts.to_points(msgs, NOW).select("kafka_offset", F.unix_millis("time").alias("ms"), "amount").collect()
    stored = {r["kafka_offset"]: r["ms"] for r in points}
    assert stored == {i: c[3] for i, c in enumerate(CASES) if c[3] is not None}
    amounts = {r["kafka_offset"]: r["amount"] for r in points}
    assert amounts[4] == 0.0 and amounts[5] == 0.0


def test_store_keeps_last_write_per_user_and_millisecond(spark):
    msgs = make_messages(spark, [
        variant(amount=20000),
        variant(amount=11000, timestamp="2024-01-01T10:00:00.0004Z"),  # same millisecond, written later
        variant(userId="v", amount=12000),
        variant(userId="", amount=13000),
    ])
    latest = alerts.latest_stored(alerts.to_points(msgs, NOW)).collect()
    got = sorted((r["user_id"] or "", r["amount"]) for r in latest)
    assert got == [("", 13000.0), ("u", 11000.0), ("v", 12000.0)]


def test_store_is_reconciled_with_the_topic(spark):
    at = [dt.datetime(2024, 1, 1, 10, 0, s, tzinfo=dt.timezone.utc) for s in range(7)]
    iso = [t.strftime("%Y-%m-%dT%H:%M:%SZ") for t in at]
    values = [
        variant(userId="agrees", timestamp=iso[0], amount=11000), variant(userId="agrees", timestamp=iso[0], amount=12000),
        variant(userId="lost", timestamp=iso[1], amount=13000), variant(userId="", timestamp=iso[2], amount=14000),
        variant(userId="differs", timestamp=iso[3], amount=15000), variant(userId="no time", timestamp=None),
        variant(userId="small", timestamp=iso[4], amount=5), variant(userId="bad time", timestamp="yesterday"),
    ]
    messages = make_messages(spark, values)
    kept, other = "suspicious_transactions", "card_declines"
    rows = [
        (1, kept, "agrees", "amount", 1.0, at[0]), (9, kept, "agrees", "amount", 12000.0, at[0]), (3, kept, None, "amount", 14000.0, at[2]),
        (4, kept, "differs", "amount", 15001.0, at[3]), (5, kept, "", "amount", 7.0, at[5]), (6, other, "lost", "amount", 13000.0, at[1]),
        (7, kept, "lost", "risk_score", 13000.0, at[1]),
    ]
    points = spark.createDataFrame(rows, "seq bigint, measurement string, user_id string, field string, value double, time timestamp")
    found = alerts.fraud_store_reconcile(messages.unionByName(messages), points).collect()
    assert sorted((r.status, r.user_id, r.time.second, r.expected_amount, r.stored_amount) for r in found) == [
        ("differs", "differs", 3, 15000.0, 15001.0), ("missing", "lost", 1, 13000.0, None), ("unexpected", None, 5, None, 7.0),
    ]
