from __future__ import annotations

import os

from opsledger.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"sales_by_product", "hospital_report", "stream_fraud_store", "incidents_preview"} <= set(jobs)
    assert all(callable(fn) for fn in jobs.values())


def test_run_writes_parquet(spark, tables_small, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert main(["consultations_per_day", tables_small, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["date", "nombre_consultations"]
    assert written.count() > 0


def test_file_jobs_write_their_reports(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    os.makedirs(exports)
    with open(os.path.join(exports, "a.csv"), "w") as f:
        f.write("Id,titre,description,service,date\n1,t,d,007,2023-01-02\n2,t,d,7,2024-01-02\n3,t,d,7,2024-02-02\n")
    assert main(["incident_files", exports, os.path.join(scratch_dir, "batch")]) == 0
    rows = spark.read.parquet(os.path.join(scratch_dir, "batch", "by_service")).collect()
    assert [tuple(r) for r in rows] == [("7", 2), ("007", 1)]
    assert main(["live_incident_files", exports, os.path.join(scratch_dir, "live")]) == 0
    assert os.listdir(os.path.join(scratch_dir, "live"))
