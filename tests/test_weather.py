from __future__ import annotations

from pyspark.sql import functions as F

from opsledger.plans import weather
from tests.conftest import make_messages


def test_hot_readings_and_rejects(spark):
    # Readings made up for the test, several deliberately malformed.
    values = ["S1,35,60", "S2,30,50", "S3,30.1,70.35", "S4, 40 ,10,x", "S5,NaN,5", "S6,35", "S7,10,wet",
              "S8,nan,1", "31,5,60", "", None, "S9,Infinity,-Infinity", "S10,\t45\t,1e1", "S11,,5", ",,,"]
    msgs = make_messages(spark, values)
    hot = {r["msg_id"]: r["value"] for r in weather.hot_weather(msgs).collect()}
    assert hot == {0: "S1,95.0,60.0", 2: "S3,86.2,70.4", 3: "S4,104.0,10.0", 4: "S5,NaN,5.0",
                   11: "S9,Infinity,-Infinity", 12: "S10,113.0,10.0"}
    rejects = {r["msg_id"]: r["reason"] for r in weather.weather_rejects(msgs).collect()}
    assert rejects == {5: "short", 6: "bad_humidity", 7: "bad_celsius", 9: "short", 13: "bad_celsius", 14: "short"}


def test_station_summaries(spark):
    msgs = make_messages(spark, ["A,31,50", "A,20,NaN", "A,NaN,10", "B,10,10", "B,12,20", "A,31,50"])
    counts = {r["station"]: (r["readings"], r["hot"], r["max_celsius"]) for r in weather.weather_hot_counts(msgs).collect()}
    assert counts == {"A": (4, 3, 31.0), "B": (2, 0, 12.0)}
    avgs = {r["station"]: (r["readings"], r["avg_celsius"], r["avg_humidity"]) for r in weather.station_averages(msgs).collect()}
    assert avgs == {"A": (2, 31.0, 50.0), "B": (2, 11.0, 15.0)}
    hourly = weather.weather_hourly_max(msgs).collect()
    assert {(r["station"], r["readings"], r["max_celsius"]) for r in hourly} == {("A", 3, 31.0), ("B", 2, 12.0)}


def test_quantiles_are_readings_near_the_exact_rank(spark):
    values = [f"S,{i},50" for i in range(1, 1001)]
    msgs = make_messages(spark, values)
    row = weather.celsius_quantiles_approx(msgs).collect()[0]
    assert row["readings"] == 1000
    assert abs(row["p50"] - 500) <= 10 and abs(row["p95"] - 950) <= 10


def test_hot_spells_of_copied_and_odd_records(spark):
    # Readings made up for the test: (partition, offset, second, value), some of them malformed.
    records = [(0, 1, 1, "A,31,5"), (0, 1, 1, "A,31,5"), (0, 2, 2, "A,wet,5"), (0, 3, 3, "A,NaN,5"), (0, 4, 4, None), (0, 5, 5, "A,30,5"),
               (0, 5, 5, "A,29,5"), (1, 0, 5, "A,40,5"), (0, 6, 6, "A,20,5"), (None, None, 7, "A,33,5"), (0, 7, 7, "A,35,5"),
               (0, 8, 0, "B,50,5"), (0, 8, 0, "B,51,5"), (0, 9, 9, "C,Infinity,5"), (0, 10, 9, "D,1,5"), (0, 11, None, ",32,5")]
    schema = "kafka_partition int, kafka_offset bigint, second int, value string"
    messages = spark.createDataFrame(records, schema).withColumn("ts", F.timestamp_seconds("second"))
    found = weather.hot_spells(messages).select(
        "station", "spell", F.unix_seconds("start_time"), F.unix_seconds("end_time"), "readings", "max_celsius"
    )
    assert sorted(map(tuple, found.collect())) == [
        ("", 1, None, None, 1, 32.0), ("A", 1, 1, 3, 2, 31.0), ("A", 2, 5, 5, 1, 40.0), ("A", 3, 7, 7, 2, 35.0),
        ("B", 1, 0, 0, 2, 51.0), ("C", 1, 9, 9, 1, None),
    ]


def test_readings_that_are_not_hot_keep_only_their_place(spark):
    found = weather.hot_or_other(make_messages(spark, ["A,31,5", "A,30,5", "A,NaN,5"])).orderBy("kafka_offset").collect()
    assert [str(r.celsius) for r in found] == ["31.0", "None", "nan"]
