from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsledger.functions.formatting import plain_double_text
from opsledger.plans import alerts

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
STOP = dt.datetime(2030, 1, 1, tzinfo=UTC)
SCHEMA = "seq bigint, measurement string, user_id string, field string, value double, time timestamp"
M = "suspicious_transactions"


def points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_value_wins_and_range_is_half_open(spark):
    df = points(spark, [
        (1, M, "u", "amount", 20000.0, T),
        (2, M, "u", "amount", 11000.0, T),
        (3, M, "v", "amount", 12000.0, T),
        (4, M, "w", "amount", 1.0, dt.datetime(1969, 12, 31, tzinfo=UTC)),
        (5, M, "w", "amount", 2.0, STOP),
        (6, "card_declines", "u", "amount", 3.0, T),
        (7, M, "", "amount", 4.0, T),
        (8, M, None, "risk_score", 0.5, T + dt.timedelta(seconds=1)),
    ])
    got = [(r["user_id"], r["amount"]) for r in alerts.fraud_alerts_read(df, stop=STOP).collect()]
    assert got == [(None, 4.0), (None, None), ("u", 11000.0), ("v", 12000.0)]


def test_series_includes_both_ends(spark):
    as_of = dt.datetime(2024, 1, 1, 16, 0, tzinfo=UTC)
    df = points(spark, [
        (1, M, "u", "amount", 1.0, as_of - dt.timedelta(hours=6)),
        (2, M, "v", "amount", 2.0, as_of - dt.timedelta(hours=6)),
        (3, M, "u", "amount", 3.0, as_of),
        (4, M, "u", "amount", 4.0, as_of - dt.timedelta(hours=6, milliseconds=1)),
        (5, M, "u", "risk_score", 5.0, as_of),
        (6, "login_failures", "u", "amount", 6.0, as_of),
    ])
    got = sorted(r["amount"] for r in alerts.fraud_amount_series(df, as_of=as_of).collect())
    assert got == [1.0, 2.0, 3.0]


def test_pivot_compact_and_summaries(spark):
    df = points(spark, [
        (1, M, "u", "amount", 20000.0, T), (2, M, "u", "risk_score", 0.9, T), (3, M, "u", "amount", 11000.0, T),
        (4, M, "u", "amount", 12000.0, T + dt.timedelta(hours=1)), (5, M, "", "amount", 15000.0, T),
    ])
    wide = {(r["user_id"], r["time"]): (r["amount"], r["risk_score"]) for r in alerts.alert_points_pivot(df).collect()}
    assert wide[("u", dt.datetime(2024, 1, 1, 10, 0))] == (11000.0, 0.9)
    compact = alerts.alert_points_compact(df)
    assert sorted(r["seq"] for r in compact.collect()) == [2, 3, 4, 5]
    again = alerts.alert_points_compact(compact.drop("day"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, compact.collect()))
    per_user = {r["user_id"]: (r["alerts"], r["total_amount"], r["max_amount"])
                for r in alerts.fraud_alerts_per_user(df, stop=STOP).collect()}
    assert per_user == {"u": (2, 23000.0, 12000.0), None: (1, 15000.0, 15000.0)}
    hours = {r["hour"].hour: r["alerts"] for r in alerts.fraud_alert_hourly_buckets(df, stop=STOP).collect()}
    assert hours == {10: 2, 11: 1}


def test_line_protocol(spark):
    df = points(spark, [
        (1, M, "u", "amount", 15000.0, T),
        (2, M, "a b,c=d", "amount", 10580.06, T),
        (3, "my measure,x", None, "amount", 1.5e7, dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)),
    ])
    lines = {r["seq"]: r["line"] for r in alerts.alerts_line_protocol(df).collect()}
    assert lines == {
        1: "suspicious_transactions,userId=u amount=15000.0 1704103200000",
        2: "suspicious_transactions,userId=a\\ b\\,c\\=d amount=10580.06 1704103200000",
        3: "my\\ measure\\,x amount=15000000.0 -1",
    }


def test_plain_double_text_round_trips(spark):
    values = [15000.0, 10580.06, 1.5e7, 1.23e-5, -2.5e-4, 1e21, 0.1 + 0.2, 123456789012.5, -1.0e7, 0.001, 9.999e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_double_text(F.col("x"))).collect()]
    for v, text in zip(values, got):
        assert "E" not in text and "." in text
        assert float(text) == v
    assert got[2] == "15000000.0" and got[3] == "0.0000123" and got[5] == "1000000000000000000000.0"


def test_line_protocol_is_written_as_text(spark, scratch_dir):
    import os

    df = points(spark, [(1, M, "u", "amount", 15000.0, T), (2, M, "u", "amount", 16000.0, T)])
    out = os.path.join(scratch_dir, "lines")
    alerts.write_line_protocol(df, out)
    assert [r["value"] for r in spark.read.text(out).collect()] == [
        "suspicious_transactions,userId=u amount=16000.0 1704103200000"
    ]


def test_compacted_store_is_partitioned_and_source_untouched(spark, scratch_dir):
    import os

    df = points(spark, [
        (1, M, "u", "amount", 1.0, T), (2, M, "u", "amount", 2.0, T), (3, "card_declines", None, "amount", 3.0, T),
    ])
    out = os.path.join(scratch_dir, "compact")
    alerts.write_compacted(df, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("measurement=")) == [
        "measurement=card_declines", f"measurement={M}",
    ]
    back = spark.read.parquet(out)
    assert sorted((r["seq"], r["value"]) for r in back.collect()) == [(2, 2.0), (3, 3.0)]
    assert df.count() == 3
