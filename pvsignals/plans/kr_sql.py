"""Reference SQL (DuckDB dialect) for the Korean jobs.

Each constant is a complete query over the raw tables registered as views under their
own names (``kr_group``, ``kr_drug``, ...).  The SQL states what each job returns in a
second, independent formulation (snapshots by a range join instead of an explode, ranks
by a window) and is used by the tests to check the Spark jobs.
"""

_KEYS = """
g AS (SELECT DISTINCT * FROM kr_group),
keys AS (
  SELECT kd_no, coalesce(grp, kd_no) AS case_id, CAST(coalesce(seq, 1) AS INTEGER) AS version,
         CAST(coalesce(trc_rpt_rsn_cd, 0) AS INTEGER) AS reason
  FROM g),
mx AS (SELECT case_id, max(version) AS mv FROM keys GROUP BY case_id),
latest AS (
  SELECT DISTINCT k.kd_no, k.case_id, k.version
  FROM keys k JOIN mx m ON k.case_id = m.case_id
  WHERE k.version = m.mv AND k.reason <> 4)"""

_PAIRS = """
pairs AS (
  SELECT DISTINCT d.kd_no, d.drug_chem, d.dose_str_dt, a.whoart_arrn, a.whoart_seq, a.rvln_dt
  FROM kr_drug d JOIN kr_adr a ON d.kd_no = a.kd_no
  WHERE d.doubt_cmbt_csf = 1 AND (d.dose_str_dt IS NULL OR d.dose_str_dt <= a.rvln_dt))"""

_PATIENT = """
patient AS (
  SELECT kd_no, year, nullif(rtrim(crtcl_case_yn), '') AS serious,
         CAST(coalesce(rpt_csf, 0) AS INTEGER) AS report_type,
         CAST(coalesce(ptnt_sex, 0) AS INTEGER) AS sex,
         CAST(CASE
           WHEN age_unit = 3 THEN 1
           WHEN age_unit IS NULL AND ptnt_agegp IS NULL THEN 0
           WHEN age_unit IS NULL AND ptnt_agegp IN (1, 2, 3, 4) THEN 1
           WHEN age_unit IS NULL AND ptnt_agegp IN (5, 6) THEN 0
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 0 AND ptnt_occr_thtm_age < 20 THEN 1
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 20 AND ptnt_occr_thtm_age < 30 THEN 2
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 30 AND ptnt_occr_thtm_age < 40 THEN 3
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 40 AND ptnt_occr_thtm_age < 50 THEN 4
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 50 AND ptnt_occr_thtm_age < 60 THEN 5
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 60 AND ptnt_occr_thtm_age < 70 THEN 6
           WHEN age_unit = 4 AND ptnt_occr_thtm_age >= 70 THEN 7
         END AS INTEGER) AS age_band
  FROM kr_basic)"""


def _reporter(missing_affiliation: str) -> str:
    return f"""
reporter AS (
  SELECT DISTINCT kd_no,
         CAST(CASE WHEN qualy_csf IS NULL THEN 0 WHEN qualy_csf = 6 THEN 5
                   WHEN qualy_csf IN (5, 7) THEN 6 ELSE qualy_csf END AS INTEGER) AS occupation,
         CAST(CASE WHEN qualy_csf_1 IS NULL THEN {missing_affiliation}
                   WHEN qualy_csf_1 IN (3, 5) THEN 3 WHEN qualy_csf_1 = 6 THEN 5
                   WHEN qualy_csf_1 = 7 THEN 6 ELSE qualy_csf_1 END AS INTEGER) AS affiliation
  FROM kr_reporter)"""


_COHORT = """
cohort AS (
  SELECT DISTINCT p.kd_no, p.drug_chem, p.whoart_arrn, p.whoart_seq, b.year, b.serious,
         b.report_type, b.sex, b.age_band, r.occupation, r.affiliation
  FROM pairs p
  JOIN latest l ON p.kd_no = l.kd_no
  JOIN patient b ON p.kd_no = b.kd_no
  JOIN reporter r ON p.kd_no = r.kd_no
  WHERE starts_with(p.drug_chem, 'zelmab') OR starts_with(p.drug_chem, 'corvatrex')),
cohort_arm AS (
  SELECT *, CASE WHEN starts_with(drug_chem, 'zelmab') THEN 1 ELSE 0 END AS study_drug
  FROM cohort)"""

COHORT_CTES = ",".join([_KEYS, _PAIRS, _PATIENT, _reporter("0"), _COHORT])
COHORT_CTES_AS_WRITTEN = ",".join([_KEYS, _PAIRS, _PATIENT, _reporter("NULL"), _COHORT])

_YEARS = "years AS (SELECT CAST(range AS INTEGER) AS as_of_year FROM range(2009, 2019))"


def _covariate_sums(agegroup_60: int, agegroup_70: int) -> str:
    def n(name, cond):
        return f"count(*) FILTER (WHERE study_drug = 1 AND {cond}) AS {name}"
    cols = [
        n("unknown_agegroup", "age_band = 0"), n("agegroup_under_20", "age_band = 1"),
        n("agegroup_20_29", "age_band = 2"), n("agegroup_30_39", "age_band = 3"),
        n("agegroup_40_49", "age_band = 4"), n("agegroup_50_59", "age_band = 5"),
        n("agegroup_60_69", f"age_band = {agegroup_60}"),
        n("agegroup_above_70", f"age_band = {agegroup_70}"),
        n("unknown_sex", "sex = 0"), n("male", "sex = 1"), n("female", "sex = 2"),
        n("non_serious", "serious = 'N'"), n("serious", "serious = 'Y'"),
        n("spontaneous_reporting", "report_type = 1"),
        n("post_marketing_surveillance", "report_type = 2"), n("literature", "report_type = 3"),
        n("unknown_report_type", "report_type = 4"), n("other_report_type", "report_type = 5"),
        n("unknown_occupation", "occupation = 0"), n("physician", "occupation = 1"),
        n("pharmacist", "occupation = 2"), n("nurse", "occupation = 3"),
        n("consumer", "occupation = 4"), n("other_health_professional", "occupation = 5"),
        n("other_occupation", "occupation = 6"),
        n("unknown_affiliation", "affiliation = 0"), n("rpvc", "affiliation = 1"),
        n("manufacturer", "affiliation = 2"), n("medical_institution", "affiliation = 3"),
        n("pharmacy", "affiliation = 4"), n("consumer_affiliation", "affiliation = 5"),
        n("other_affiliation", "affiliation = 6"),
    ]
    return ",\n         ".join(cols)


COVARIATE_COLUMNS = [
    "unknown_agegroup", "agegroup_under_20", "agegroup_20_29", "agegroup_30_39",
    "agegroup_40_49", "agegroup_50_59", "agegroup_60_69", "agegroup_above_70", "unknown_sex",
    "male", "female", "non_serious", "serious", "spontaneous_reporting",
    "post_marketing_surveillance", "literature", "unknown_report_type", "other_report_type",
    "unknown_occupation", "physician", "pharmacist", "nurse", "consumer",
    "other_health_professional", "other_occupation", "unknown_affiliation", "rpvc",
    "manufacturer", "medical_institution", "pharmacy", "consumer_affiliation",
    "other_affiliation",
]
_COV_LIST = ", ".join(f"f.{c}" for c in COVARIATE_COLUMNS)


def _snapshot_features(as_written: bool) -> str:
    d = "CASE WHEN t.matched > 0 THEN t.n0 - s.c END" if as_written else "t.n0 - s.c"
    sums = _covariate_sums(5, 5) if as_written else _covariate_sums(6, 7)
    return f"""
{_YEARS},
snap AS (
  SELECT y.as_of_year, c.whoart_arrn,
         count(*) FILTER (WHERE study_drug = 1) AS a,
         count(*) FILTER (WHERE study_drug = 0) AS c,
         {sums}
  FROM cohort_arm c JOIN years y ON c.year BETWEEN 2009 AND y.as_of_year
  GROUP BY y.as_of_year, c.whoart_arrn),
tot AS (
  SELECT as_of_year, CAST(sum(a) AS BIGINT) AS n1, CAST(sum(c) AS BIGINT) AS n0,
         count(*) FILTER (WHERE a > 0 AND c > 0) AS matched
  FROM snap GROUP BY as_of_year),
features AS (
  SELECT s.*, t.n1 - s.a AS b, {d} AS d
  FROM snap s JOIN tot t ON s.as_of_year = t.as_of_year
  WHERE s.a > 0),
lab AS (
  SELECT DISTINCT TRY_CAST(rtrim(event) AS INTEGER) AS event, label
  FROM event_labels WHERE system = 'KR' AND drug = 'zelmab'),
soc AS (
  SELECT DISTINCT TRY_CAST(rtrim(event) AS INTEGER) AS event, soc1
  FROM organ_classes WHERE system = 'KR'),
labelled AS (
  SELECT DISTINCT f.as_of_year, f.whoart_arrn, l.label, f.a, f.b, f.c, f.d, o.soc1, {_COV_LIST}
  FROM features f JOIN lab l ON f.whoart_arrn = l.event JOIN soc o ON f.whoart_arrn = o.event)"""


_SNAPSHOT_CTES = COHORT_CTES + "," + _snapshot_features(False)
_SNAPSHOT_CTES_AS_WRITTEN = COHORT_CTES_AS_WRITTEN + "," + _snapshot_features(True)

KR_VERSION_KEYS = "WITH " + _KEYS + """
SELECT k.kd_no, k.case_id, k.version, k.reason, k.version = m.mv AS is_latest,
       k.reason = 4 AS nullified
FROM keys k JOIN mx m ON k.case_id = m.case_id"""

KR_LATEST_REPORTS = "WITH " + _KEYS + "\nSELECT kd_no, case_id, version FROM latest"

KR_NULLIFIED_CASES = "WITH " + _KEYS + """
SELECT DISTINCT k.kd_no, k.case_id, k.version
FROM keys k JOIN mx m ON k.case_id = m.case_id
WHERE k.version = m.mv AND k.reason = 4"""

KR_VERSION_TIES = "WITH " + _KEYS + """
SELECT k.case_id, k.version, count(*) AS reports
FROM keys k JOIN mx m ON k.case_id = m.case_id AND k.version = m.mv
GROUP BY k.case_id, k.version HAVING count(*) > 1"""

KR_DRUG_EVENT_PAIRS = "WITH " + _PAIRS + "\nSELECT * FROM pairs"

KR_DROPPED_PAIRS = """
SELECT DISTINCT d.kd_no, d.drug_chem, d.dose_str_dt, a.whoart_arrn, a.whoart_seq, a.rvln_dt,
       CASE WHEN a.rvln_dt IS NULL THEN 'no_onset' ELSE 'onset_before_start' END AS reason
FROM kr_drug d JOIN kr_adr a ON d.kd_no = a.kd_no
WHERE d.doubt_cmbt_csf = 1 AND d.dose_str_dt IS NOT NULL
  AND (a.rvln_dt IS NULL OR a.rvln_dt < d.dose_str_dt)"""

KR_PATIENT_RECODE = "WITH " + _PATIENT + """
SELECT kd_no, year, serious, report_type, sex, age_band FROM patient"""

KR_REPORTER_RECODE = "WITH " + _reporter("0") + "\nSELECT * FROM reporter"

KR_COHORT_ROWS = "WITH " + COHORT_CTES + "\nSELECT * FROM cohort_arm"

KR_UNMATCHED_REPORTS = "WITH " + _KEYS + "," + _PAIRS + """
SELECT l.kd_no,
       NOT EXISTS (SELECT 1 FROM kr_basic b WHERE b.kd_no = l.kd_no) AS missing_basic,
       NOT EXISTS (SELECT 1 FROM kr_reporter r WHERE r.kd_no = l.kd_no) AS missing_reporter
FROM (SELECT DISTINCT kd_no FROM latest) l
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.kd_no = l.kd_no)
  AND (NOT EXISTS (SELECT 1 FROM kr_basic b WHERE b.kd_no = l.kd_no)
       OR NOT EXISTS (SELECT 1 FROM kr_reporter r WHERE r.kd_no = l.kd_no))"""

KR_EVENT_COUNTS = "WITH " + COHORT_CTES + """
SELECT whoart_arrn, count(*) FILTER (WHERE study_drug = 1) AS study_rows,
       count(*) FILTER (WHERE study_drug = 0) AS comparator_rows
FROM cohort_arm GROUP BY whoart_arrn"""

_ALL_YEARS = """,
ev AS (
  SELECT whoart_arrn, count(*) FILTER (WHERE study_drug = 1) AS a,
         count(*) FILTER (WHERE study_drug = 0) AS c
  FROM cohort_arm GROUP BY whoart_arrn),
tot AS (SELECT CAST(sum(a) AS BIGINT) AS n1, CAST(sum(c) AS BIGINT) AS n0 FROM ev),
ct AS (SELECT ev.whoart_arrn, ev.a, tot.n1 - ev.a AS b, ev.c, tot.n0 - ev.c AS d
       FROM ev CROSS JOIN tot WHERE ev.a > 0)"""

KR_CONTINGENCY = "WITH " + COHORT_CTES + _ALL_YEARS + "\nSELECT * FROM ct"

KR_EVENTS_BY_FREQUENCY = "WITH " + COHORT_CTES + _ALL_YEARS + """
SELECT whoart_arrn, a, rank() OVER (ORDER BY a DESC) AS rank FROM ct"""

KR_CUMULATIVE_CONTINGENCY = "WITH " + _SNAPSHOT_CTES + """
SELECT as_of_year, whoart_arrn, a, b, c, d FROM features"""

KR_COVARIATE_COUNTS = "WITH " + _SNAPSHOT_CTES + f"""
SELECT f.as_of_year, f.whoart_arrn, {_COV_LIST} FROM features f"""

KR_ARM_TOTALS = "WITH " + COHORT_CTES + "," + _YEARS + """,
arms AS (SELECT * FROM (VALUES (1), (0)) v(study_drug)),
rows_ AS (
  SELECT y.as_of_year, c.study_drug, count(*) AS rows, count(DISTINCT c.whoart_arrn) AS events
  FROM cohort_arm c JOIN years y ON c.year BETWEEN 2009 AND y.as_of_year
  GROUP BY y.as_of_year, c.study_drug)
SELECT y.as_of_year, a.study_drug, coalesce(r.rows, 0) AS rows, coalesce(r.events, 0) AS events
FROM years y CROSS JOIN arms a
LEFT JOIN rows_ r ON r.as_of_year = y.as_of_year AND r.study_drug = a.study_drug"""

_INDICATORS = ", ".join(
    f"CAST(coalesce({col} = {lvl}, false) AS INTEGER) AS {name}" for name, col, lvl in [
        ("unknown_agegroup", "age_band", 0), ("agegroup_under_20", "age_band", 1),
        ("agegroup_20_29", "age_band", 2), ("agegroup_30_39", "age_band", 3),
        ("agegroup_40_49", "age_band", 4), ("agegroup_50_59", "age_band", 5),
        ("agegroup_60_69", "age_band", 6), ("agegroup_above_70", "age_band", 7),
        ("unknown_sex", "sex", 0), ("male", "sex", 1), ("female", "sex", 2),
        ("non_serious", "serious", "'N'"), ("serious", "serious", "'Y'"),
        ("spontaneous_reporting", "report_type", 1),
        ("post_marketing_surveillance", "report_type", 2), ("literature", "report_type", 3),
        ("unknown_report_type", "report_type", 4), ("other_report_type", "report_type", 5),
        ("unknown_occupation", "occupation", 0), ("physician", "occupation", 1),
        ("pharmacist", "occupation", 2), ("nurse", "occupation", 3),
        ("consumer", "occupation", 4), ("other_health_professional", "occupation", 5),
        ("other_occupation", "occupation", 6), ("unknown_affiliation", "affiliation", 0),
        ("rpvc", "affiliation", 1), ("manufacturer", "affiliation", 2),
        ("medical_institution", "affiliation", 3), ("pharmacy", "affiliation", 4),
        ("consumer_affiliation", "affiliation", 5), ("other_affiliation", "affiliation", 6)])

KR_INDICATORS = "WITH " + COHORT_CTES + f"""
SELECT kd_no, whoart_arrn, whoart_seq, drug_chem, year, {_INDICATORS}
FROM cohort_arm WHERE study_drug = 1"""

_DATASET_COLUMNS = ("as_of_year, whoart_arrn, label, a, b, c, d, soc1, "
                    + ", ".join(COVARIATE_COLUMNS))

KR_TRAINING_SNAPSHOTS = "WITH " + _SNAPSHOT_CTES + f"""
SELECT {_DATASET_COLUMNS} FROM labelled WHERE label IN (0, 1)"""

KR_PREDICTION_SNAPSHOTS = "WITH " + _SNAPSHOT_CTES + f"""
SELECT {_DATASET_COLUMNS} FROM labelled WHERE label = 2"""

KR_TRAINING_SNAPSHOTS_AS_WRITTEN = "WITH " + _SNAPSHOT_CTES_AS_WRITTEN + f"""
SELECT {_DATASET_COLUMNS} FROM labelled WHERE label IS NULL OR label <> 2"""

KR_SNAPSHOT_LABEL_COUNTS = "WITH " + _SNAPSHOT_CTES + """,
labels_ AS (SELECT * FROM (VALUES (0), (1), (2)) v(label)),
counts AS (SELECT as_of_year, label, count(*) AS rows FROM labelled
           WHERE label IN (0, 1, 2) GROUP BY as_of_year, label)
SELECT y.as_of_year, l.label, coalesce(c.rows, 0) AS rows
FROM years y CROSS JOIN labels_ l
LEFT JOIN counts c ON c.as_of_year = y.as_of_year AND c.label = l.label"""

KR_SNAPSHOT_APPEND = "WITH " + _SNAPSHOT_CTES + f"""
SELECT 'training' AS dataset, {_DATASET_COLUMNS} FROM labelled
WHERE label IN (0, 1) AND as_of_year = 2018
UNION ALL
SELECT 'prediction' AS dataset, {_DATASET_COLUMNS} FROM labelled
WHERE label = 2 AND as_of_year = 2018"""

COHORT_DRUG_NAMES = """
SELECT 'KR' AS system, drug_chem AS drug_name,
       CASE WHEN starts_with(drug_chem, 'zelmab') THEN 1 ELSE 0 END AS arm, count(*) AS rows
FROM kr_drug
WHERE doubt_cmbt_csf = 1
  AND (starts_with(drug_chem, 'zelmab') OR starts_with(drug_chem, 'corvatrex'))
GROUP BY drug_chem
UNION ALL
SELECT 'US' AS system, prod_ai AS drug_name,
       CASE WHEN starts_with(prod_ai, 'ZELMAB') THEN 1 ELSE 0 END AS arm, count(*) AS rows
FROM us_drug
WHERE nullif(rtrim(role_cod), '') IN ('PS', 'SS')
  AND (starts_with(prod_ai, 'ZELMAB') OR starts_with(prod_ai, 'CORVATREX'))
GROUP BY prod_ai"""

EVENT_LABEL_LOOKUP = """
WITH rows_ AS (
  SELECT DISTINCT system, rtrim(event) AS event, label
  FROM event_labels WHERE drug = 'zelmab' AND label IS NOT NULL)
SELECT system, event, label, count(*) OVER (PARTITION BY system, event) > 1 AS conflict
FROM rows_"""

ORGAN_CLASS_LOOKUP = """
WITH rows_ AS (SELECT DISTINCT system, rtrim(event) AS event, soc1 FROM organ_classes)
SELECT system, event, soc1, count(*) OVER (PARTITION BY system, event) AS classes FROM rows_"""
