"""Fraud rule review, lost alerts, erasure of users, staffing forecast and shared patients."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from opsledger.plans import erasure, fraud_review, hospital_planning
from tests.conftest import make_messages

NAN, INF = float("nan"), float("inf")


def test_threshold_curve_of_odd_amounts(spark):
    bodies = [("a", "NaN"), (None, 50), ("a", 100), ("b", 101)]
    values = [json.dumps({"userId": u, "amount": a}) for u, a in bodies] + ['{"userId":"c","amount":1e400}', "", None]
    curve = fraud_review.fraud_threshold_curve(make_messages(spark, values), [100, 0, INF])
    assert sorted(tuple(r) for r in curve.collect()) == [(0.0, 4, 3), (100.0, 2, 2), (INF, 0, 0)]
    empty = fraud_review.fraud_threshold_curve(make_messages(spark, values).limit(0), [1])
    assert [tuple(r) for r in empty.collect()] == [(1.0, 0, 0)]
    for wrong in ([], [NAN]):
        with pytest.raises(ValueError, match="limits"):
            fraud_review.fraud_threshold_curve(make_messages(spark, values), wrong)


# Payloads made up for the test, with what looser rules find in them: (user, amount, timestamp), or None for no alert.
REPLAYED = [
    ('{"userid":"u","AMOUNT":15000,"TimeStamp":"soon"}', ("u", 15000.0, "soon")),
    ('{"userId":1.50,"amount":"2e4","timestamp":7,"o":{"userId":1.5,"a":1,"a":2}}', ("1.50", 20000.0, None)),
    ('{"userId":{"a":1,"a":2},"amount":10001}', (None, 10001.0, None)),
    ('{"Amount":1,"userId":"u","amount":20000,"x":[{"amount":3}]}', ("u", 20000.0, None)),
    ('{"amount":20000,"userId":"u","Amount":1}', None),
    ('{"userId":"\\ud800","amount":1e400,"x":null}', ("?", INF, None)),
    ('{"userId":"u","amount":10000,"x":1}', None),
    ('{"userId":"u","amount":"NaN","x":1}', None),
    ('{"userId":"u","amount":NaN,"x":1}', None),
    ('{"userId":"u","amount":{"v":20000}}', None),
    ('{"userId":"u","amount":true}', None),
    ('{"userId":"u","amount":20000}', None),  # accepted by the strict rules
    ("{'userId':'u','amount':20000}", None),
    ('[{"userid":"u","amount":20000}]', None),
    ('{"userid":"u","amount":20000} {}', None),
    ('{"userid":"u","amount":200', None),
    ("", None),
    (None, None),
]


def test_replay_finds_lost_alerts_and_writes_the_unreadable(spark, scratch_dir):
    out = os.path.join(scratch_dir, "replayed")
    messages = make_messages(spark, [payload for payload, _ in REPLAYED])
    found = fraud_review.replay_rejects(messages.union(messages), out).collect()
    assert {r["msg_id"]: tuple(r)[1:] for r in found} == {i: want for i, (_, want) in enumerate(REPLAYED) if want}
    assert len(found) == len({r["msg_id"] for r in found})
    unreadable = spark.read.parquet(out).where("outcome = 'unreadable'")
    assert sorted(r["msg_id"] for r in unreadable.collect()) == [8, 9, 10, 12, 13, 14, 15, 16, 17]


def erasure_tables(spark):
    """Made-up records: of user ``ab`` by key, by payload and within broken texts; ``abc`` is another user."""
    rows = [
        (0, "ab", '{"userId":"x","amount":1}'), (1, None, '{"userId":"ab","amount":1}'), (2, "x", 'broken "ab'), (2, "x", 'broken "ab'),
        (3, "x", '{"userId":"abc","amount":1}'), (4, "x", "broken abc"), (5, None, None), (6, "AB", '{"userId":"AB","amount":1}'),
        (7, "é", '{"userId":"x","amount":1,"note":"😀é"}'), (8, "x", "a"),
    ]
    messages = spark.createDataFrame(rows, "msg_id bigint, key string, value string").select(
        "msg_id", F.lit(0).alias("kafka_partition"), F.col("msg_id").alias("kafka_offset"), F.current_timestamp().alias("ts"), "key", "value"
    )
    points = [(1, "fraud", "ab"), (2, "other", "ab"), (3, "fraud", "abc"), (4, "fraud", None)]
    return messages, spark.createDataFrame(points, "seq bigint, measurement string, user_id string")


def test_erasure(spark, scratch_dir):
    messages, points = erasure_tables(spark)

    def erase(users, name, tables=(messages, points)):
        found = erasure.erase_users(*tables, users, os.path.join(scratch_dir, name)).collect()
        left = [spark.read.parquet(os.path.join(scratch_dir, name, f"{t}.parquet")) for t in ("transaction_messages", "alert_points")]
        return {(r["source"][:5], r["record_id"]): r["copies"] for r in found}, left

    of_ab = {("trans", 0): 1, ("trans", 1): 1, ("trans", 2): 2, ("trans", 4): 1, ("alert", 1): 1, ("alert", 2): 1}
    found, left = erase(["ab"], "one")
    assert found == of_ab
    assert sorted(r["msg_id"] for r in left[0].collect()) == [3, 5, 6, 7, 8] and left[0].columns == messages.columns
    assert sorted(r["seq"] for r in left[1].collect()) == [3, 4] and left[1].columns == points.columns
    assert erase(["ab"], "again", left)[0] == {}
    then, _ = erase(["é", "abc"], "then", left)
    assert then == {("trans", 3): 1, ("trans", 7): 1, ("alert", 3): 1}
    assert erase(["abc", "ab", "é", "ab"], "together")[0] == of_ab | then
    assert erase([], "nobody")[0] == {}
    with pytest.raises(ValueError, match="empty"):
        erase(["ab", ""], "wrong")


def visits(spark, rows):
    return spark.createDataFrame(rows, "date date, medecin_id bigint, patient_id bigint")


DOCTORS = [(1, "A", "Cardiologie"), (2, "B", None), (3, "B", "Pédiatrie"), (4, "C", "Cardiologie")]


def test_forecast_follows_weekdays_and_ignores_the_future(spark):
    start = hospital_planning.FORECAST_START
    doctors = spark.createDataFrame(DOCTORS, "id bigint, name string, specialite string")
    days = [start + dt.timedelta(days=i) for i in range(-80, 40)]
    # Cardiology is closed at weekends; the doctor without a specialty has one visit in the history; paediatrics only later ones.
    rows = [(day, 1 + 3 * (i % 2), i) for day in days for i in range(0 if day.weekday() > 4 else 10)]
    past = [r for r in rows if r[0] < start] + [(start - dt.timedelta(days=56), 2, None), (start - dt.timedelta(days=57), 3, 1), (start, 9, 1)]
    later = [r for r in rows if r[0] >= start] + [(start, 3, 1), (start, None, 1)]
    found = {(r["specialite"], r["date"]): (r["forecast"], r["actual"])
             for r in hospital_planning.consultations_forecast(visits(spark, past + later), doctors).collect()}
    month = [start + dt.timedelta(days=i) for i in range(28)]
    assert set(found) == set(itertools.product(["Cardiologie", None], month))
    for day in month:
        want = 0 if day.weekday() > 4 else 10
        assert found["Cardiologie", day] == (pytest.approx(want, abs=1e-6), want)
        assert found[None, day] == (pytest.approx(1 / 56, abs=0.02), 0)
    without = hospital_planning.consultations_forecast(visits(spark, past), doctors).collect()
    assert {(r["specialite"], r["date"]): r["forecast"] for r in without} == {k: v[0] for k, v in found.items()}
    assert {r["actual"] for r in without} == {0}


@pytest.mark.parametrize("block", [1, 3, 200])
def test_shared_patients_whatever_the_block(spark, block):
    draw = random.Random(5)
    rows = [(dt.date(2024, 1, 1), draw.choice([None, *range(12)]), draw.choice([None, 0, 0, 0, *range(9)])) for _ in range(150)]
    doctors = spark.createDataFrame([(i,) for i in range(10)], "id bigint")
    patients = {i: {p for _, m, p in rows if m == i and p is not None} for i in range(10)}
    expected = [
        (a, b, len(patients[a] & patients[b]), len(patients[a] & patients[b]) / min(len(patients[a]), len(patients[b])))
        for a, b in itertools.combinations(range(10), 2) if patients[a] & patients[b]
    ]
    got = hospital_planning.doctor_shared_patients(visits(spark, rows), doctors, block).collect()
    assert sorted(tuple(r) for r in got) == expected
