from __future__ import annotations

import datetime as dt

import pytest

from opsledger.plans import hospital
from tests.conftest import explain_text

DAY_ONE, DAY_TWO = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def tables(spark):
    medecins = spark.createDataFrame(
        [(1, "A", "Cardiologie"), (2, "A", "Pédiatrie"), (3, "B", None), (4, "C", "Cardiologie")],
        "id bigint, name string, specialite string",
    )
    consultations = spark.createDataFrame(
        [
            (1, DAY_ONE, 1, 10), (2, DAY_ONE, 2, 10), (3, DAY_TWO, 1, 11), (4, DAY_TWO, 3, None),
            (5, DAY_TWO, 9, 12), (6, DAY_TWO, 1, 11), (7, DAY_TWO, None, 13),
        ],
        "consultation_id bigint, date date, medecin_id bigint, patient_id bigint",
    )
    return consultations, medecins


def pairs(df, a, b):
    return [(r[a], r[b]) for r in df.collect()]


def test_reports(spark):
    c, m = tables(spark)
    assert pairs(hospital.consultations_per_day(c), "date", "nombre_consultations") == [(DAY_ONE, 2), (DAY_TWO, 5)]
    assert pairs(hospital.consultations_per_doctor(c, m), "name", "nombre_consultations") == [("A", 4), ("B", 1)]
    assert pairs(hospital.patients_per_doctor(c, m), "name", "nombre_patients") == [("A", 2), ("B", 0)]
    assert pairs(hospital.patients_per_doctor_approx(c, m), "name", "nombre_patients") == [("A", 2), ("B", 0)]


def test_sql_reports(spark):
    c, m = tables(spark)
    hospital.register_tables(spark, c, m)
    got = [(r["report"], r["key"], r["value"]) for r in hospital.hospital_report(spark).collect()]
    assert got == [("patients_per_doctor", "A", 2), ("patients_per_doctor", "B", 0),
                   ("per_day", "2024-01-01", 2), ("per_day", "2024-01-02", 5),
                   ("per_doctor", "A", 4), ("per_doctor", "B", 1)]


def test_validation_reports(spark):
    c, m = tables(spark)
    per_id = {r["id"]: r["consultations"] for r in hospital.consultations_per_doctor_id(c, m).collect()}
    assert per_id == {1: 3, 2: 1, 3: 1, 4: 0}
    orphans = sorted(((r["medecin_id"] is None, r["medecin_id"], r["consultations"])
                      for r in hospital.consultations_unknown_doctor(c, m).collect()))
    assert orphans == [(False, 9, 1), (True, None, 1)]
    doubles = [(r["medecin_id"], r["entries"], r["first_id"]) for r in hospital.consultations_double_entries(c).collect()]
    assert doubles == [(1, 2, 3)]
    spec = {r["specialite"]: (r["consultations"], r["patients"]) for r in hospital.consultations_per_specialty(c, m).collect()}
    assert spec == {"Cardiologie": (3, 2), "Pédiatrie": (1, 1), None: (1, 0)}


def test_daily_top_and_visits(spark):
    c, m = tables(spark)
    top = [(r["date"], r["rank"], r["medecin_id"], r["consultations"])
           for r in hospital.doctor_daily_top(c, k=2).orderBy("date", "rank").collect()]
    assert top == [(DAY_ONE, 1, 1, 1), (DAY_ONE, 2, 2, 1), (DAY_TWO, 1, 1, 2), (DAY_TWO, 2, 3, 1)]
    visits = {r["patient_id"]: (r["visits"], r["doctors"]) for r in hospital.patient_visit_counts(c).collect()}
    assert visits == {10: (2, 2), 11: (2, 1), 12: (1, 1), 13: (1, 0)}
    monthly = [(r["medecin_id"], r["consultations"], r["patients"])
               for r in hospital.consultations_per_doctor_month(c).orderBy("medecin_id").collect()]
    assert monthly == [(1, 3, 2), (2, 1, 1), (3, 1, 0), (9, 1, 1)]


def research_tables(spark):
    """Made-up patients: six of one group, four of another, five without birth date or city, and one never seen."""
    day = dt.date(2024, 5, 17)
    patients = [(i, dt.date(1980 + i, 1, 1), "Lyon") for i in range(6)] + [(i, dt.date(1995, 1, 1), "Lyon") for i in range(10, 14)]
    patients += [(i, None, None) for i in range(20, 25)] + [(14, dt.date(1995, 1, 1), "Lyon")]
    visits = [(i, day, 1 if i % 2 else None, pid) for i, (pid, *_) in enumerate(patients[:-1])]
    visits += [(50, day, 7, 0), (51, day, 1, 0), (52, day, 1, 0), (53, day, 1, 999), (54, day, 1, None)]
    return (
        spark.createDataFrame(visits, "consultation_id bigint, date date, medecin_id bigint, patient_id bigint"),
        spark.createDataFrame([(1, "Dr A", "Cardiologie")], "id bigint, name string, specialite string"),
        spark.createDataFrame(patients, "id bigint, birth_date date, city string"),
    )


def test_research_extract_hides_small_groups_and_ids(spark):
    tables = research_tables(spark)
    found = hospital.research_extract(*tables, secret=b"made up for this test").collect()
    groups = {}
    for row in found:
        groups.setdefault((row.birth_decade, row.city), []).append(row)
    assert {key: (len(rows), len({r.patient_code for r in rows})) for key, rows in groups.items()} == {
        (1980, "Lyon"): (9, 6), (None, None): (5, 5),
    }
    assert {r.month for r in found} == {dt.date(2024, 5, 1)} and {r.specialite for r in found} == {"Cardiologie", None}
    again = hospital.research_extract(*tables, secret=b"another").collect()
    assert not {r.patient_code for r in found} & {r.patient_code for r in again}
    with pytest.raises(ValueError, match="secret"):
        hospital.research_extract(*tables, secret=b"")


def test_the_secret_shows_in_no_plan(spark):
    plan = explain_text(hospital.research_extract(*research_tables(spark), secret=b"made up for this test"))
    assert "made up" not in plan and b"made up for this test".hex() not in plan
