"""Reference SQL (DuckDB dialect) for the hospital jobs, over ``consultations``
and ``medecins`` views. Used by the tests to check the jobs' results."""

CONSULTATIONS_PER_DAY_SQL = """
SELECT date, COUNT(*) AS nombre_consultations FROM consultations GROUP BY date ORDER BY date NULLS FIRST
"""

CONSULTATIONS_PER_DOCTOR_NAME_SQL = """
SELECT m.name, COUNT(*) AS nombre_consultations
FROM consultations c JOIN medecins m ON c.medecin_id = m.id
GROUP BY m.name ORDER BY m.name NULLS FIRST
"""

DISTINCT_PATIENTS_PER_DOCTOR_NAME_SQL = """
SELECT m.name, COUNT(DISTINCT c.patient_id) AS nombre_patients
FROM consultations c JOIN medecins m ON c.medecin_id = m.id
GROUP BY m.name ORDER BY m.name NULLS FIRST
"""

CONSULTATIONS_PER_LISTED_DOCTOR_SQL = """
SELECT m.id, m.name, m.specialite, COALESCE(c.n, 0) AS consultations
FROM medecins m LEFT JOIN (SELECT medecin_id, COUNT(*) AS n FROM consultations GROUP BY medecin_id) c
  ON c.medecin_id = m.id
"""

ORPHANED_DOCTOR_IDS_SQL = """
SELECT medecin_id, COUNT(*) AS consultations, MIN(date) AS first_date, MAX(date) AS last_date
FROM consultations c
WHERE medecin_id IS NULL OR NOT EXISTS (SELECT 1 FROM medecins m WHERE m.id = c.medecin_id)
GROUP BY medecin_id
"""

DOUBLE_ENTRIES_SQL = """
SELECT date, medecin_id, patient_id, COUNT(*) AS entries, MIN(consultation_id) AS first_id
FROM consultations GROUP BY date, medecin_id, patient_id HAVING COUNT(*) > 1
"""

MONTHLY_LOAD_PER_DOCTOR_SQL = """
SELECT medecin_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS consultations,
       COUNT(DISTINCT patient_id) AS patients
FROM consultations WHERE medecin_id IS NOT NULL GROUP BY 1, 2
"""

TOP_THREE_DOCTORS_PER_DAY_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, medecin_id, consultations FROM (
    SELECT date, medecin_id, consultations,
           row_number() OVER (PARTITION BY date ORDER BY consultations DESC, medecin_id ASC) AS rank
    FROM (SELECT date, medecin_id, COUNT(*) AS consultations FROM consultations
          WHERE medecin_id IS NOT NULL GROUP BY date, medecin_id)
) WHERE rank <= 3
"""

LOAD_PER_SPECIALTY_SQL = """
SELECT m.specialite, COUNT(*) AS consultations, COUNT(DISTINCT c.patient_id) AS patients
FROM consultations c JOIN medecins m ON c.medecin_id = m.id
GROUP BY m.specialite
"""

VISITS_PER_PATIENT_SQL = """
SELECT patient_id, COUNT(*) AS visits, COUNT(DISTINCT medecin_id) AS doctors,
       MIN(date) AS first_visit, MAX(date) AS last_visit
FROM consultations WHERE patient_id IS NOT NULL GROUP BY patient_id
"""

HOSPITAL_REPORTS_SQL = """
SELECT 'per_day' AS report, strftime(date, '%Y-%m-%d') AS key, COUNT(*) AS value
FROM consultations GROUP BY date
UNION ALL
SELECT 'per_doctor', m.name, COUNT(*)
FROM consultations c JOIN medecins m ON c.medecin_id = m.id GROUP BY m.name
UNION ALL
SELECT 'patients_per_doctor', m.name, COUNT(DISTINCT c.patient_id)
FROM consultations c JOIN medecins m ON c.medecin_id = m.id GROUP BY m.name
"""

RETURNS_WITHIN_30_DAYS_SQL = """
WITH visits AS (
    SELECT DISTINCT specialite, patient_id, date
    FROM consultations JOIN medecins ON medecin_id = medecins.id WHERE patient_id IS NOT NULL
), followed AS (
    SELECT *, lead(date) OVER (PARTITION BY specialite, patient_id ORDER BY date) - date AS days FROM visits
)
SELECT specialite, COUNT(*) AS visits, COUNT(*) FILTER (WHERE days <= 30) AS returns,
       COUNT(*) FILTER (WHERE days <= 30) / COUNT(*) AS return_rate
FROM followed GROUP BY specialite
"""

SHARED_PATIENTS_SQL = """
WITH seen AS (
    SELECT DISTINCT medecin_id AS doctor, patient_id
    FROM consultations JOIN medecins ON medecin_id = medecins.id WHERE patient_id IS NOT NULL
), sizes AS (SELECT doctor, COUNT(*) AS patients FROM seen GROUP BY doctor)
SELECT a.doctor AS doctor_a, b.doctor AS doctor_b, COUNT(*) AS shared_patients,
       COUNT(*) / LEAST(ANY_VALUE(x.patients), ANY_VALUE(y.patients)) AS overlap
FROM seen a JOIN seen b ON a.patient_id = b.patient_id AND a.doctor < b.doctor
JOIN sizes x ON x.doctor = a.doctor JOIN sizes y ON y.doctor = b.doctor
GROUP BY a.doctor, b.doctor
"""
