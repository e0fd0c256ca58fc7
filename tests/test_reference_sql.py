"""Batch jobs against their reference SQL, on stored tables and on the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from opsledger.plans import (
    alerts,
    alerts_sql,
    hospital,
    hospital_planning,
    hospital_sql,
    incidents,
    incidents_sql,
    messages,
    sales,
    sales_sql,
    weather,
    weather_sql,
)
from tests.frames import diff, duckdb_over, duckdb_rows, same_rows, spark_rows

PAIRS = [
    (sales.sales_by_product_job, sales_sql.REVENUE_PER_PRODUCT_SQL),
    (sales.sales_quantity_by_product_job, sales_sql.UNITS_PER_PRODUCT_SQL),
    (sales.sales_by_day_job, sales_sql.REVENUE_PER_DAY_SQL),
    (sales.sales_by_product_day_job, sales_sql.REVENUE_AND_UNITS_PER_PRODUCT_DAY_SQL),
    (sales.sales_top_products_job, sales_sql.TOP_TWO_PRODUCTS_SQL),
    (sales.sales_running_revenue_job, sales_sql.RUNNING_DAILY_REVENUE_SQL),
    (sales.sales_amount_mismatch_job, sales_sql.TOTAL_MISMATCH_LINES_SQL),
    (sales.sales_line_rejects_job, sales_sql.MALFORMED_LINES_SQL),
    (sales.sales_lines_ingest_job, sales_sql.TYPED_SALES_LINES_SQL),
    (sales.sales_report_lines_job, sales_sql.SALES_REPORT_LINES_SQL),
    (sales.sales_file_quality_job, sales_sql.LINE_QUALITY_PER_FILE_SQL),
    (incidents.incidents_service_variants_job, incidents_sql.SERVICE_SPELLINGS_SQL),
    (weather.weather_station_daily_job, weather_sql.DAILY_STATION_SUMMARY_SQL),
    (incidents.incidents_by_service_job, incidents_sql.INCIDENTS_PER_SERVICE_SQL),
    (incidents.incidents_by_service_sql_job, incidents_sql.INCIDENTS_PER_SERVICE_SQL_FORM_SQL),
    (incidents.incidents_top_years_job, incidents_sql.TOP_TWO_INCIDENT_YEARS_SQL),
    (incidents.incidents_by_service_year_job, incidents_sql.INCIDENTS_PER_SERVICE_YEAR_SQL),
    (incidents.incidents_by_month_job, incidents_sql.INCIDENTS_PER_MONTH_SQL),
    (incidents.incidents_typed_job, incidents_sql.TYPED_INCIDENTS_SQL),
    (incidents.incidents_distinct_job, incidents_sql.DISTINCT_INCIDENTS_SQL),
    (incidents.incidents_reused_ids_job, incidents_sql.REUSED_INCIDENT_IDS_SQL),
    (incidents.incidents_top_titles_per_service_job, incidents_sql.TOP_THREE_TITLES_PER_SERVICE_SQL),
    (incidents.incidents_preview_job, incidents_sql.FIRST_TWENTY_ARRIVALS_SQL),
    (incidents.incidents_arrival_lag_job, incidents_sql.ARRIVAL_LAG_PER_SERVICE_SQL),
    (hospital.hospital_report_job, hospital_sql.HOSPITAL_REPORTS_SQL),
    (hospital.consultations_per_day_job, hospital_sql.CONSULTATIONS_PER_DAY_SQL),
    (hospital.consultations_per_doctor_job, hospital_sql.CONSULTATIONS_PER_DOCTOR_NAME_SQL),
    (hospital.patients_per_doctor_job, hospital_sql.DISTINCT_PATIENTS_PER_DOCTOR_NAME_SQL),
    (hospital.consultations_per_doctor_id_job, hospital_sql.CONSULTATIONS_PER_LISTED_DOCTOR_SQL),
    (hospital.consultations_unknown_doctor_job, hospital_sql.ORPHANED_DOCTOR_IDS_SQL),
    (hospital.consultations_double_entries_job, hospital_sql.DOUBLE_ENTRIES_SQL),
    (hospital.consultations_per_doctor_month_job, hospital_sql.MONTHLY_LOAD_PER_DOCTOR_SQL),
    (hospital.doctor_daily_top_job, hospital_sql.TOP_THREE_DOCTORS_PER_DAY_SQL),
    (hospital.consultations_per_specialty_job, hospital_sql.LOAD_PER_SPECIALTY_SQL),
    (hospital.patient_visit_counts_job, hospital_sql.VISITS_PER_PATIENT_SQL),
    (sales.sales_abc_classes_job, sales_sql.ABC_CLASSES_SQL),
    (incidents.incident_outages_job, incidents_sql.OUTAGES_SQL),
    (hospital.patient_return_rate_job, hospital_sql.RETURNS_WITHIN_30_DAYS_SQL),
    (hospital_planning.doctor_shared_patients_job, hospital_sql.SHARED_PATIENTS_SQL),
    (weather.weather_hot_spells_job, weather_sql.HOT_SPELLS_SQL),
    (messages.message_delivery_audit_job, messages.DELIVERY_AUDIT_SQL),
    (messages.messages_dedup_redelivered_job, messages.REDELIVERY_FREE_MESSAGES_SQL),
    (weather.weather_rejects_job, weather_sql.WEATHER_REJECTS_SQL),
    (weather.weather_hot_counts_job, weather_sql.HOT_COUNTS_PER_STATION_SQL),
    (alerts.fraud_alerts_read_job, alerts_sql.STORED_ALERTS_SQL),
    (alerts.alert_points_pivot_job, alerts_sql.POINTS_WIDE_SQL),
    (alerts.alert_points_compact_job, alerts_sql.COMPACTED_POINTS_SQL),
    (alerts.fraud_alerts_per_user_job, alerts_sql.ALERTS_PER_USER_SQL),
    (alerts.fraud_alert_hourly_buckets_job, alerts_sql.HOURLY_ALERT_BUCKETS_SQL),
    (alerts.alert_points_rewrites_job, alerts_sql.POINT_REWRITES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    got = spark_rows(job(spark, tables))
    expected = duckdb_rows(duckdb_over(tables), sql)
    assert same_rows(got, expected), diff(got, expected)
