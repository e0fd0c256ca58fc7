"""Physical plan shapes: pruning, pushdown, partial aggregation, top-k, JVM-only."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from opsledger.plans import alerts, hospital, sales
from tests.conftest import explain_text


def test_scan_reads_only_needed_columns_and_aggregates_partially(spark, tables_small):
    plan = explain_text(sales.sales_by_product_job(spark, tables_small))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan


def test_join_filters_are_pushed_to_the_scan(spark, tables_small):
    plan = explain_text(hospital.patients_per_doctor_job(spark, tables_small))
    assert "PushedFilters: [IsNotNull(medecin_id)]" in plan
    assert "BroadcastHashJoin" in plan


def test_global_top_k_does_not_sort_everything(spark, tables_small):
    plan = explain_text(sales.sales_top_products_job(spark, tables_small))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, tables_small):
    plan = explain_text(hospital.doctor_daily_top_job(spark, tables_small))
    assert "WindowGroupLimit" in plan


def test_store_reads_prune_measurement_and_day(spark, tables_small, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    points = spark.read.parquet(os.path.join(tables_small, "alert_points.parquet"))
    alerts.write_compacted(points, store)
    stop = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    read = alerts.fraud_alerts_read(spark.read.parquet(store), stop=stop)
    plan = explain_text(read)
    assert "PartitionFilters" in plan and "day" in plan.split("PartitionFilters")[1].split("\n")[0]
    assert "measurement" in plan.split("PartitionFilters")[1].split("\n")[0]
    assert read.count() == alerts.fraud_alerts_read(points, stop=stop).count()
