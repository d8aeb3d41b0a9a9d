"""Reference SQL (DuckDB dialect) for the tables of a study report."""

from .kr_sql import COHORT_CTES
from .us_sql import ANALYSIS_CTES


def _levels(table: str, report: str, system: str, variables: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{system}' AS system, study_drug, '{name}' AS variable, CAST({name} AS VARCHAR) AS level, count(DISTINCT {report}) AS reports, "
        f"count(DISTINCT {report}) / (SELECT count(DISTINCT w.{report}) FROM {table} w WHERE w.study_drug = r.study_drug) AS share "
        f"FROM {table} r GROUP BY study_drug, {name}" for name in variables)


COHORT_CHARACTERISTICS = f"""
SELECT * FROM (WITH {COHORT_CTES}
{_levels("cohort_arm", "kd_no", "KR", ("sex", "age_band", "serious", "report_type", "occupation", "affiliation"))})
UNION ALL
SELECT * FROM ({ANALYSIS_CTES}
{_levels("analysis", "caseid", "US", ("sex", "age_band", "serious", "occupation", "source"))})"""

KR_TIME_TO_ONSET = f"""
WITH {COHORT_CTES},
days AS (
  SELECT whoart_arrn, CAST(starts_with(drug_chem, 'zelmab') AS INTEGER) AS study_drug, p.kd_no,
         date_diff('day', min(dose_str_dt), min(rvln_dt)) AS days
  FROM pairs p JOIN (SELECT DISTINCT kd_no FROM latest) l ON p.kd_no = l.kd_no
  WHERE dose_str_dt IS NOT NULL AND rvln_dt IS NOT NULL AND (starts_with(drug_chem, 'zelmab') OR starts_with(drug_chem, 'corvatrex'))
  GROUP BY ALL)
SELECT whoart_arrn, study_drug, count(*) AS reports, quantile_cont(days, 0.25) AS q1_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3_days
FROM days GROUP BY whoart_arrn, study_drug"""

US_CASE_SERIES = ANALYSIS_CTES + """,
lists AS (
  SELECT primaryid, caseid,
         list_sort(coalesce(list(DISTINCT prod_ai) FILTER (WHERE prod_ai IS NOT NULL AND coalesce(role_cod IN ('PS', 'SS'), false)), [])) AS suspects,
         list_sort(coalesce(list(DISTINCT prod_ai) FILTER (WHERE prod_ai IS NOT NULL AND NOT coalesce(role_cod IN ('PS', 'SS'), false)), [])) AS other_drugs
  FROM drug GROUP BY primaryid, caseid),
terms AS (SELECT DISTINCT primaryid, caseid, pt FROM reac WHERE pt IS NOT NULL),
filed AS (SELECT primaryid, caseid, min(year * 10 + quarter) AS f FROM us_demo GROUP BY primaryid, caseid)
SELECT t.pt, l.primaryid, l.caseid, l.age, l.age_cod, l.sex, l.occp_cod, CAST(f // 10 AS INTEGER) AS year, CAST(f % 10 AS INTEGER) AS quarter,
       s.suspects, s.other_drugs,
       list_sort(coalesce((SELECT list(o.pt) FROM terms o WHERE o.primaryid = l.primaryid AND o.caseid = l.caseid AND o.pt <> t.pt), [])) AS other_terms,
       list_sort(coalesce((SELECT list(DISTINCT o.outc_cod) FROM outc o WHERE o.primaryid = l.primaryid AND o.caseid = l.caseid AND o.outc_cod IS NOT NULL), [])) AS outcomes
FROM latest l JOIN terms t USING (primaryid, caseid) JOIN lists s USING (primaryid, caseid) JOIN filed USING (primaryid, caseid)
WHERE EXISTS (SELECT 1 FROM cohort_drugs c WHERE c.study_drug = 1 AND c.primaryid = l.primaryid AND c.caseid = l.caseid)"""
