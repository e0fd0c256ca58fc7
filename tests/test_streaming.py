from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from opsledger.plans import alerts, incidents, weather
from opsledger.sources.csv import INCIDENT_CSV_OPTIONS, INCIDENT_SCHEMA
from opsledger.streaming import fraud as live_fraud
from opsledger.streaming import incidents as live_incidents
from opsledger.streaming import sinks, topics
from opsledger.streaming.runner import await_all, checkpoint_of, start_foreach_batch
from tests.conftest import make_messages

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def drop_wave(spark, landing, rows, wave):
    df = spark.createDataFrame(
        [(r[0], "t", "d", r[1], r[2], f"incoming/w{wave}.csv", START + dt.timedelta(hours=wave)) for r in rows],
        INCIDENT_SCHEMA,
    )
    df.coalesce(1).write.mode("append").options(**INCIDENT_CSV_OPTIONS).csv(landing)
    time.sleep(0.05)


def years(df):
    return [(r["year"], r["count"]) for r in df.collect()]


def test_running_top_years_across_restarts(spark, scratch_dir):
    landing, run_dir = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    drop_wave(spark, landing, [(1, "IT", "2020-01-01"), (2, "IT", "2021-01-01"), (3, "Net", "2021-02-01")], 0)
    assert years(live_incidents.run_top_years(spark, landing, run_dir)) == [(2021, 2), (2020, 1)]
    drop_wave(spark, landing, [(4 + i, "IT", "2019-03-01") for i in range(3)], 1)
    assert years(live_incidents.run_top_years(spark, landing, run_dir)) == [(2019, 3), (2021, 2)]
    drop_wave(spark, landing, [(10, "IT", "N/A"), (11, "IT", ""), (12, "", None), (13, "IT", "2019-02-30")], 2)
    assert years(live_incidents.run_top_years(spark, landing, run_dir)) == [(None, 4), (2019, 3)]
    # Nothing new: a rerun neither recounts nor changes the result.
    assert years(live_incidents.run_top_years(spark, landing, run_dir)) == [(None, 4), (2019, 3)]


def test_live_reports_equal_batch(spark, scratch_dir):
    landing, run_dir = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    services = ["Infra", "infra", " Infra", "", None, "Net"]
    for wave in range(3):
        rows = [(wave * 100 + i, services[(wave + i) % len(services)], f"20{18 + (i % 5)}-0{1 + wave}-15")
                for i in range(12)]
        drop_wave(spark, landing, rows, wave)
    live = live_incidents.run_incident_reports(spark, landing, run_dir, max_files_per_trigger=1)
    batch = incidents.incident_report(spark, spark.read.options(**INCIDENT_CSV_OPTIONS).schema(INCIDENT_SCHEMA).csv(landing))
    assert sorted(map(tuple, live.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    per_day = live_incidents.run_by_service_day(spark, landing, os.path.join(scratch_dir, "run2"))
    assert per_day.agg(F.sum("count")).first()[0] == 36


def test_report_history_is_folded_and_survives_repeated_batches(spark, scratch_dir):
    landing, run_dir = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    wanted, totals = set(), {}
    for wave in range(11):
        services = [["IT", None], ["IT"], ["", "Net", "IT"]][wave % 3]
        drop_wave(spark, landing, [(wave * 10 + i, service, "x") for i, service in enumerate(services)], wave * 24)
        for service in services:
            totals[service] = totals.get(service, 0) + 1
        wanted |= {(START.date() + dt.timedelta(days=wave), *entry) for entry in totals.items()}
        if wave in (7, 10):
            found = live_incidents.run_report_history(spark, landing, run_dir, fold_every=3, max_files_per_trigger=1)
            assert {tuple(r) for r in found.collect()} == wanted and found.count() == len(wanted)
    assert len(os.listdir(os.path.join(run_dir, "out", "report_history"))) <= 10


def test_a_reader_of_folded_batches_sees_finished_folders_only(spark, scratch_dir):
    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def total():
        return [tuple(r) for r in sinks.read_folded(spark, scratch_dir, one.schema, merge).collect()]

    one = spark.createDataFrame([("a", 1)], "k string, n bigint")
    assert total() == []
    write = sinks.folding_writer(scratch_dir, lambda batch: batch, merge, every=2)
    for batch_id in range(7):
        write(one, batch_id)
        write(one, batch_id)
        assert total() == [("a", batch_id + 1)]
        assert len(os.listdir(scratch_dir)) <= 5
    # What a failed attempt leaves has no end mark yet. The repeated batch replaces it.
    one.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(scratch_dir, "batch=7"))
    assert total() == [("a", 7)]
    write(one, 7)
    assert total() == [("a", 8)]


def test_failure_of_one_query_stops_the_other(spark, scratch_dir):
    source = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def fail(batch, batch_id):
        raise ValueError("sink unavailable")

    from opsledger.streaming.runner import Trigger

    every_second = Trigger(available_now=False, interval="1 second")
    healthy = start_foreach_batch(source, lambda b, i: None, checkpoint_of(scratch_dir, "ok"), trigger=every_second)
    failing = start_foreach_batch(source, fail, checkpoint_of(scratch_dir, "bad"), trigger=every_second)
    with pytest.raises(StreamingQueryException):
        await_all([healthy, failing])
    assert not healthy.isActive


def write_topic_file(spark, folder, values, first_offset):
    msgs = make_messages(spark, values).withColumn("kafka_offset", F.col("kafka_offset") + first_offset)
    msgs = msgs.withColumn("msg_id", F.col("kafka_offset"))
    msgs.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_topic_processor_resumes_without_repeats(spark, scratch_dir):
    source, run_dir = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "run")
    write_topic_file(spark, source, ["straße", None, "x"], 0)
    assert topics.run_uppercase(spark, source, run_dir).count() == 2
    write_topic_file(spark, source, ["ﬁn"], 3)
    out = topics.run_uppercase(spark, source, run_dir)
    assert sorted((r["msg_id"], r["value"]) for r in out.collect()) == [(0, "STRASSE"), (2, "X"), (3, "FIN")]


def test_weather_streams_equal_batch(spark, scratch_dir):
    source = os.path.join(scratch_dir, "weather")
    values = ["A,31,50", "A,20,NaN", "B,10,10", "B,35.5,20", "C,x,1", "A,40,55"]
    write_topic_file(spark, source, values[:3], 0)
    write_topic_file(spark, source, values[3:], 3)
    run_dir = os.path.join(scratch_dir, "run")
    hot = topics.run_hot_weather(spark, source, run_dir, max_files_per_trigger=1)
    batch_in = spark.read.parquet(source)
    assert sorted(map(tuple, hot.collect())) == sorted(map(tuple, weather.hot_weather(batch_in).collect()))
    rejects = spark.read.parquet(os.path.join(run_dir, "rejects")).collect()
    assert [(r["msg_id"], r["reason"]) for r in rejects] == [(4, "bad_celsius")]
    averages = topics.run_station_averages(spark, source, os.path.join(scratch_dir, "run2"), max_files_per_trigger=1)
    assert sorted(map(tuple, averages.collect())) == sorted(map(tuple, weather.station_averages(batch_in).collect()))
    hourly = topics.run_weather_hourly_max(spark, source, os.path.join(scratch_dir, "run3"), max_files_per_trigger=1)
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, weather.weather_hourly_max(batch_in).collect()))


def test_detect_and_store_chain_and_rerun(spark, scratch_dir):
    source, run_dir = os.path.join(scratch_dir, "tx"), os.path.join(scratch_dir, "run")
    payloads = [json.dumps({"userId": u, "amount": a, "timestamp": "2024-01-01T10:00:00Z"})
                for u, a in [("u", 20000), ("u", 11000), ("v", 500), ("w", 15000.5)]]
    payloads += ['{"userId":"x","amount":99999}', "{'bad':1}"]
    write_topic_file(spark, source, payloads, 0)
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    stored = live_fraud.run_detect_and_store(spark, source, run_dir, now)
    got = sorted((r["user_id"], r["amount"], r["time"]) for r in stored.collect())
    at10 = dt.datetime(2024, 1, 1, 10, 0)
    assert got == [("u", 11000.0, at10), ("w", 15000.5, at10), ("x", 99999.0, dt.datetime(2025, 1, 1))]
    files_before = len(spark.read.parquet(live_fraud.store_path(run_dir)).inputFiles())
    again = live_fraud.run_detect_and_store(spark, source, run_dir, now)
    assert again.count() == 3
    assert len(spark.read.parquet(live_fraud.store_path(run_dir)).inputFiles()) == files_before
    batch_in = spark.read.parquet(source)
    stored_without_rule = alerts.latest_stored(alerts.to_points(batch_in, now))
    assert stored_without_rule.count() == 4
    published = live_fraud.read_alerts(spark, run_dir)
    assert sorted(r["user_id"] for r in published.collect()) == ["u", "u", "w", "x"]


def test_failed_batch_is_replayed_after_restart(spark, scratch_dir):
    from opsledger.streaming.runner import run_with_restarts, start_foreach_batch
    from opsledger.streaming.sinks import upsert_writer

    source = os.path.join(scratch_dir, "topic")
    write_topic_file(spark, source, ["a", "b", "c"], 0)
    out, marker = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "failed-once")
    write = upsert_writer(out)

    def flaky(batch, batch_id):
        write(batch, batch_id)
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise OSError("store unavailable")  # made-up transient failure for the test

    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    run_with_restarts(lambda: [start_foreach_batch(stream.select("msg_id", "value"), flaky, checkpoint_of(scratch_dir, "q"))])
    rows = spark.read.parquet(out).collect()
    assert sorted((r["msg_id"], r["batch_id"]) for r in rows) == [(0, 0), (1, 0), (2, 0)]


def test_windows_are_complete_and_late_rows_dropped(spark, scratch_dir):
    landing, run_dir = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    drop_wave(spark, landing, [(1, "IT", "2024-05-01"), (2, "IT", "2024-05-01"), (3, "Net", "2024-05-20")], 0)
    live_incidents.run_windowed_by_service_day(spark, landing, run_dir)
    # Within the bound of 30 days, at the newest day, and far behind it.
    drop_wave(spark, landing, [(4, "IT", "2024-05-01"), (5, "Net", "2024-05-21"), (6, "IT", "2023-01-01")], 1)
    got = live_incidents.run_windowed_by_service_day(spark, landing, run_dir).collect()
    assert sorted((r["service"], str(r["day"]), r["count"]) for r in got) == [
        ("IT", "2024-05-01", 3), ("Net", "2024-05-20", 1), ("Net", "2024-05-21", 1),
    ]


def test_user_windows_hold_every_timed_alert(spark, scratch_dir):
    source = os.path.join(scratch_dir, "tx")
    values = [
        json.dumps({"userId": f"u{i % 3}", "amount": 20000 + i, "timestamp": f"2024-01-01T{i:02d}:30:00Z"}) for i in range(24)
    ]
    write_topic_file(spark, source, values, 0)
    got = live_fraud.run_user_window_alerts(spark, source, os.path.join(scratch_dir, "run")).collect()
    assert len(got) == 24 and sum(r["alerts"] for r in got) == 24


@pytest.mark.parametrize("module,run", [
    (topics, topics.run_uppercase), (topics, topics.run_hot_weather), (topics, topics.run_station_averages),
    (topics, topics.run_weather_hourly_max), (live_fraud, live_fraud.run_detect), (live_fraud, live_fraud.run_store),
    (live_fraud, live_fraud.run_detect_and_store), (live_fraud, live_fraud.run_user_window_alerts),
])
def test_jobs_pass_kafka_options_to_the_source(spark, scratch_dir, monkeypatch, module, run):
    class Opened(Exception):
        pass

    def stand_in(_, **options):
        assert options == {"path": None, "bootstrap_servers": "broker:9092", "topic": "in", "min_partitions": 64}
        raise Opened

    monkeypatch.setattr(module, "read_topic_stream", stand_in)
    with pytest.raises(Opened):
        run(spark, None, scratch_dir, bootstrap_servers="broker:9092", topic="in", min_partitions=64)


def test_a_second_run_of_the_store_writes_no_point(spark, tables_small, scratch_dir):
    options = {"file_glob": "transaction_messages.parquet"}
    clocks = [dt.datetime(2024, 7, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
    first = live_fraud.run_store(spark, tables_small, scratch_dir, clocks[0], **options)
    points, written = sorted(map(tuple, first.collect()), key=str), spark.read.parquet(live_fraud.store_path(scratch_dir)).count()
    second = live_fraud.run_store(spark, tables_small, scratch_dir, clocks[1], **options)
    assert sorted(map(tuple, second.collect()), key=str) == points
    assert spark.read.parquet(live_fraud.store_path(scratch_dir)).count() == written
    times = {row.time for row in second.collect()}
    assert dt.datetime(2024, 7, 1) in times and dt.datetime(2024, 7, 2) not in times
