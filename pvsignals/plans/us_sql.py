"""Reference SQL (DuckDB dialect) for the US jobs.

Each constant is a complete query over the raw tables registered as views under their
own names (``us_demo``, ``us_drug``, ...), used by the tests to check the Spark jobs.
"""

_DEMO = """
demo AS (
  SELECT primaryid, caseid, caseversion, age, nullif(rtrim(age_cod), '') AS age_cod,
         nullif(rtrim(sex), '') AS sex, nullif(rtrim(occp_cod), '') AS occp_cod, wt, year, quarter
  FROM us_demo),
mx AS (SELECT caseid, max(caseversion) AS mv FROM demo GROUP BY caseid),
latest AS (
  SELECT DISTINCT d.primaryid, d.caseid, d.age, d.age_cod, d.sex, d.occp_cod
  FROM demo d JOIN mx m ON d.caseid = m.caseid
  WHERE d.caseversion = m.mv OR (d.caseversion IS NULL AND m.mv IS NULL)),
all_versions AS (SELECT DISTINCT primaryid, caseid, age, age_cod, sex, occp_cod FROM demo)"""

_CHILDREN = """
drug AS (SELECT primaryid, caseid, nullif(rtrim(role_cod), '') AS role_cod,
                nullif(rtrim(prod_ai), '') AS prod_ai FROM us_drug),
reac AS (SELECT primaryid, caseid, nullif(rtrim(pt), '') AS pt FROM us_reac),
outc AS (SELECT primaryid, caseid, nullif(rtrim(outc_cod), '') AS outc_cod FROM us_outc),
rpsr AS (SELECT primaryid, caseid, nullif(rtrim(rpsr_cod), '') AS rpsr_cod FROM us_rpsr),
cohort_drugs AS (
  SELECT DISTINCT primaryid, caseid, role_cod, prod_ai,
         CASE WHEN starts_with(prod_ai, 'ZELMAB') THEN 1 ELSE 0 END AS study_drug
  FROM drug
  WHERE role_cod IN ('PS', 'SS')
    AND (starts_with(prod_ai, 'ZELMAB') OR starts_with(prod_ai, 'CORVATREX')))"""

_AGE = """CAST(CASE WHEN age IS NULL OR age_cod IS NULL THEN 0 WHEN age_cod <> 'YR' THEN 1
                WHEN age < 20 THEN 1 WHEN age < 30 THEN 2 WHEN age < 40 THEN 3
                WHEN age < 50 THEN 4 WHEN age < 60 THEN 5 WHEN age < 70 THEN 6 ELSE 7 END
           AS INTEGER)"""
_SEX = "CAST(CASE WHEN sex = 'M' THEN 1 WHEN sex = 'F' THEN 2 ELSE 0 END AS INTEGER)"
_OCC = """CAST(CASE WHEN occp_cod = 'MD' THEN 1 WHEN occp_cod = 'PH' THEN 2
                WHEN occp_cod = 'CN' THEN 3 WHEN occp_cod IN ('OT', 'LW') THEN 4 ELSE 0 END
           AS INTEGER)"""


def _source(study_codes: str) -> str:
    return f"""CAST(CASE WHEN rpsr_cod IS NULL THEN 0 WHEN rpsr_cod = 'FGN' THEN 1
                WHEN rpsr_cod IN ({study_codes}) THEN 2 WHEN rpsr_cod = 'LIT' THEN 3
                WHEN rpsr_cod = 'CSM' THEN 4 WHEN rpsr_cod = 'HP' THEN 5
                WHEN rpsr_cod = 'UF' THEN 6 WHEN rpsr_cod = 'CR' THEN 7
                WHEN rpsr_cod = 'DT' THEN 8 ELSE 9 END AS INTEGER)"""


def _analysis(versions: str, study_codes: str) -> str:
    return f"""
raw AS (
  SELECT DISTINCT l.primaryid, l.caseid, l.age, l.age_cod, l.sex, l.occp_cod,
         g.role_cod, g.prod_ai, r.pt, o.outc_cod, s.rpsr_cod
  FROM cohort_drugs g
  JOIN {versions} l ON g.primaryid = l.primaryid AND g.caseid = l.caseid
  LEFT JOIN reac r ON r.primaryid = l.primaryid AND r.caseid = l.caseid
  LEFT JOIN outc o ON o.primaryid = l.primaryid AND o.caseid = l.caseid
  LEFT JOIN rpsr s ON s.primaryid = l.primaryid AND s.caseid = l.caseid),
analysis AS (
  SELECT primaryid, caseid, prod_ai, role_cod, pt,
         CASE WHEN starts_with(prod_ai, 'ZELMAB') THEN 1 ELSE 0 END AS study_drug,
         {_AGE} AS age_band, {_SEX} AS sex, {_OCC} AS occupation,
         CAST(CASE WHEN outc_cod IS NULL THEN 0 ELSE 1 END AS INTEGER) AS serious,
         {_source(study_codes)} AS source
  FROM raw)"""


COVARIATES = [
    ("sae_y", "serious = 1"), ("sae_n", "serious = 0"),
    ("sex_unknown", "sex = 0"), ("male", "sex = 1"), ("female1", "sex = 2"),
    ("age_unknown", "age_band = 0"), ("age_group1", "age_band = 1"),
    ("age_group2", "age_band = 2"), ("age_group3", "age_band = 3"),
    ("age_group4", "age_band = 4"), ("age_group5", "age_band = 5"),
    ("age_group6", "age_band = 6"), ("age_group7", "age_band = 7"),
    ("occu_unknown", "occupation = 0"), ("physician", "occupation = 1"),
    ("pharmacist", "occupation = 2"), ("consumer_occu", "occupation = 3"),
    ("hcp_occu", "occupation = 4"),
    ("rpsr_unknown", "source = 0"), ("foreign", "source = 1"), ("study", "source = 2"),
    ("literature", "source = 3"), ("consumer_rpsr", "source = 4"), ("hcp_rpsr", "source = 5"),
    ("user_facility", "source = 6"), ("manufacturer", "source = 7"),
    ("distributor", "source = 8"), ("others_rpsr", "source = 9"),
]
_COV_SUMS = ",\n         ".join(
    f'count(*) FILTER (WHERE study_drug = 1 AND {cond}) AS "{name}"' for name, cond in COVARIATES)
_COV_LIST = ", ".join(f'f."{name}"' for name, _ in COVARIATES)


def _features(as_written: bool) -> str:
    d = "CASE WHEN t.matched > 0 THEN t.n0 - e.c END" if as_written else "t.n0 - e.c"
    return f"""
ev AS (
  SELECT pt, count(*) FILTER (WHERE study_drug = 1) AS a,
         count(*) FILTER (WHERE study_drug = 0) AS c,
         {_COV_SUMS}
  FROM analysis GROUP BY pt),
tot AS (SELECT CAST(sum(a) AS BIGINT) AS n1, CAST(sum(c) AS BIGINT) AS n0,
               count(*) FILTER (WHERE a > 0 AND c > 0) AS matched FROM ev),
features AS (
  SELECT e.*, t.n1 - e.a AS b, {d} AS d FROM ev e CROSS JOIN tot t WHERE e.a > 0),
lab AS (SELECT DISTINCT rtrim(event) AS event, label FROM event_labels
        WHERE system = 'US' AND drug = 'zelmab'),
soc AS (SELECT DISTINCT rtrim(event) AS event, soc1 FROM organ_classes WHERE system = 'US'),
labelled AS (
  SELECT DISTINCT f.pt AS event, l.label, f.a, f.b, f.c, f.d, o.soc1, {_COV_LIST}
  FROM features f JOIN lab l ON f.pt = l.event JOIN soc o ON f.pt = o.event)"""


_BASE = "WITH " + _DEMO + "," + _CHILDREN + ","
ANALYSIS_CTES = _BASE + _analysis("latest", "'SDY', 'SPY'")
_DATASET = ANALYSIS_CTES + "," + _features(False)
_DATASET_AS_WRITTEN = _BASE + _analysis("all_versions", "'SPY'") + "," + _features(True)
_DATASET_COLUMNS = "event, label, a, b, c, d, soc1, " + ", ".join(f'"{n}"' for n, _ in COVARIATES)

US_LATEST_VERSIONS = "WITH " + _DEMO + "\nSELECT * FROM latest"

US_WEIGHT_PARSE = r"""
SELECT primaryid, caseid, year, quarter, wt,
       CASE WHEN regexp_full_match(trim(wt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(wt) AS DOUBLE) END AS wt_kg,
       coalesce(regexp_full_match(trim(wt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
         AS wt_valid
FROM us_demo"""

US_DEMO_RECODE = "WITH " + _DEMO + f"""
SELECT primaryid, caseid, {_AGE} AS age_band, {_SEX} AS sex, {_OCC} AS occupation FROM latest"""

US_REPORT_LEVELS = _BASE + """
versions AS (SELECT DISTINCT primaryid, caseid FROM latest),
lv AS (
  SELECT DISTINCT v.primaryid, v.caseid, o.outc_cod, s.rpsr_cod
  FROM versions v
  LEFT JOIN outc o ON o.primaryid = v.primaryid AND o.caseid = v.caseid
  LEFT JOIN rpsr s ON s.primaryid = v.primaryid AND s.caseid = v.caseid)
SELECT primaryid, caseid, outc_cod, rpsr_cod,
       CAST(CASE WHEN outc_cod IS NULL THEN 0 ELSE 1 END AS INTEGER) AS serious,
       """ + _source("'SDY', 'SPY'") + """ AS source
FROM lv"""

US_COHORT_DRUGS = _BASE[:-1] + "\nSELECT * FROM cohort_drugs"

US_ANALYSIS_ROWS = ANALYSIS_CTES + "\nSELECT * FROM analysis"

US_CONTINGENCY = ANALYSIS_CTES + "," + _features(False) + """
SELECT pt, a, b, c, d FROM features"""

US_COVARIATE_COUNTS = ANALYSIS_CTES + "," + _features(False) + f"""
SELECT f.pt, {_COV_LIST} FROM features f"""

US_ARM_TOTALS = ANALYSIS_CTES + """,
arms AS (SELECT * FROM (VALUES (1), (0)) v(study_drug)),
per_arm AS (
  SELECT study_drug, count(*) AS rows,
         count(DISTINCT coalesce(pt, chr(0) || 'null')) AS terms
  FROM analysis GROUP BY study_drug)
SELECT a.study_drug, coalesce(p.rows, 0) AS rows, coalesce(p.terms, 0) AS terms
FROM arms a LEFT JOIN per_arm p ON p.study_drug = a.study_drug"""

US_TRAINING_SET = _DATASET + f"""
SELECT {_DATASET_COLUMNS} FROM labelled WHERE label IN (0, 1)"""

US_PREDICTION_SET = _DATASET + f"""
SELECT {_DATASET_COLUMNS} FROM labelled WHERE label = 2"""

US_TRAINING_SET_AS_WRITTEN = _DATASET_AS_WRITTEN + f"""
SELECT {_DATASET_COLUMNS} FROM labelled WHERE label IS NULL OR label <> 2"""

US_REFILED_VERSIONS = """
SELECT primaryid, caseid, count(*) AS filings,
       CAST(min(year * 10 + quarter) AS INTEGER) AS first_period,
       CAST(max(year * 10 + quarter) AS INTEGER) AS last_period
FROM us_demo GROUP BY primaryid, caseid HAVING count(*) > 1"""
