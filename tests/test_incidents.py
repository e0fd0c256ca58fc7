from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from opsledger.functions.dates import day_from_text
from opsledger.plans import incidents
from opsledger.sources.csv import INCIDENT_CSV_OPTIONS, INCIDENT_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def make_incidents(spark, rows):
    """rows: (id, titre, description, service, date[, source_file, arrived_at])."""
    full = []
    for i, r in enumerate(rows):
        r = tuple(r)
        if len(r) == 5:
            r = r + (f"incoming/f{i:03d}.csv", START + dt.timedelta(minutes=i))
        full.append(r)
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def test_day_rule(spark):
    # Date texts made up for the test, most of them deliberately unusable.
    texts = ["2023-01-15", "2023-01-15 10:00:00", " 2023-01-15", "15/01/2023", "2023-02-30", "N/A", "",
             None, "2023-01-15 25:00:00", "2023-01-15T10:00:00", "2024-02-29", "2023-1-15"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(day_from_text(F.col("t"))).collect()]
    assert got == [dt.date(2023, 1, 15), dt.date(2023, 1, 15), None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_services_are_kept_as_written_and_ties_break_on_key(spark):
    services = ["Infra", "Infra", "infra", " Infra", "Infra ", "", None, None, "Sécurité"]
    df = make_incidents(spark, [(i, "t", "d", s, "2023-01-01") for i, s in enumerate(services)])
    got = [(r["service"], r["count"]) for r in incidents.incidents_by_service(df).collect()]
    assert got == [(None, 2), ("Infra", 2), ("", 1), (" Infra", 1), ("Infra ", 1), ("Sécurité", 1), ("infra", 1)]
    sql = [(r["service"], r["incident_count"]) for r in incidents.incidents_by_service_sql(spark, df).collect()]
    assert sql == got


def test_top_years_sequence(spark):
    rows = [(1, "a", "d", "S", "2020-05-01"), (2, "a", "d", "S", "2021-05-01"), (3, "a", "d", "S", "2021-06-01")]
    top = lambda df: [(r["year"], r["incident_count"]) for r in incidents.incidents_top_years(df).collect()]
    assert top(make_incidents(spark, rows)) == [(2021, 2), (2020, 1)]
    rows += [(4 + i, "a", "d", "S", "2019-01-01") for i in range(3)]
    assert top(make_incidents(spark, rows)) == [(2019, 3), (2021, 2)]
    rows += [(10 + i, "a", "d", "S", bad) for i, bad in enumerate(["N/A", "", None, "2019-02-30"])]
    assert top(make_incidents(spark, rows)) == [(None, 4), (2019, 3)]


def test_distinct_and_reused_ids(spark):
    base = (7, "Down", "x\ny", "Infra", "2023-01-01")
    rows = [
        base + ("incoming/b.csv", START + dt.timedelta(hours=2)),
        base + ("incoming/a.csv", START + dt.timedelta(hours=1)),
        base + ("incoming/0.csv", START + dt.timedelta(hours=1)),
        (7, "Other", None, "Infra", "2023-01-01", "incoming/c.csv", START),
        (8, None, None, None, None, "incoming/c.csv", START),
        (8, None, None, None, None, "incoming/d.csv", START + dt.timedelta(hours=3)),
    ]
    df = make_incidents(spark, rows)
    distinct = {(r["id"], r["titre"]): r for r in incidents.incidents_distinct(df).collect()}
    assert distinct[(7, "Down")]["copies"] == 3
    assert distinct[(7, "Down")]["first_file"] == "incoming/0.csv"
    assert distinct[(8, None)]["copies"] == 2
    reused = [(r["id"], r["rows"], r["versions"]) for r in incidents.incidents_reused_ids(df).collect()]
    assert reused == [(7, 4, 2)]


def test_titles_per_service_and_preview(spark):
    rows = [(i, t, "d", "S", "2023-01-01") for i, t in enumerate(["b", "b", "a", "a", None, None, "c"])]
    df = make_incidents(spark, rows)
    got = [(r["rank"], r["titre"], r["count"]) for r in
           incidents.incidents_top_titles_per_service(df).orderBy("rank").collect()]
    assert got == [(1, None, 2), (2, "a", 2), (3, "b", 2)]
    preview = incidents.incidents_preview(df, n=3).collect()
    assert [r["id"] for r in preview] == [0, 1, 2]


def test_arrival_lag(spark):
    rows = [
        (1, "t", "d", "S", "2023-12-01", "f", dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)),
        (2, "t", "d", "S", "2023-12-31 10:00:00", "f", dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone.utc)),
        (3, "t", "d", "S", "N/A", "f", START),
    ]
    got = incidents.incidents_arrival_lag(make_incidents(spark, rows)).collect()
    assert [(r["service"], r["rows"], r["max_lag_days"], r["late_rows"]) for r in got] == [("S", 2, 31, 1)]


def test_report_from_csv_with_inferred_types(spark, scratch_dir):
    rows = [(1, "Server Down", 'multi\nline "quoted", text', "IT", "2023-01-15"),
            (2, "Latency", "", "Network", "2022-02-01"),
            (3, None, "d", "", "2023-03-01"),
            (4, "x", "d", "IT", "2023-04-01")]
    df = make_incidents(spark, rows)
    path = os.path.join(scratch_dir, "landing")
    df.coalesce(1).write.options(**INCIDENT_CSV_OPTIONS).csv(path)
    report = incidents.run_incident_report(spark, path, os.path.join(scratch_dir, "reports"))
    got = sorted((r["report"], r["key"], r["count"]) for r in report.collect())
    assert got == [("by_service", "", 1), ("by_service", "IT", 2), ("by_service", "Network", 1),
                   ("top_years", "2022", 1), ("top_years", "2023", 3)]
    written = spark.read.parquet(os.path.join(scratch_dir, "reports", "by_service")).collect()
    assert [r["service"] for r in written] == ["IT", "", "Network"]


def test_services_that_look_like_numbers_stay_apart(spark, scratch_dir):
    rows = [(1, "t", "d", "007", "2023-01-15"), (2, "t", "d", "7", "2023-01-16")]
    path = os.path.join(scratch_dir, "landing")
    make_incidents(spark, rows).coalesce(1).write.options(**INCIDENT_CSV_OPTIONS).csv(path)
    report = incidents.run_incident_report(spark, path, os.path.join(scratch_dir, "reports"))
    assert sorted(map(tuple, report.collect())) == [("by_service", "007", 1), ("by_service", "7", 1), ("top_years", "2023", 2)]
