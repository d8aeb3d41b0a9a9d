"""Reference SQL (DuckDB dialect) for the screening jobs."""

US_DRUG_EVENT_SCREEN = """
WITH top AS (SELECT caseid, max(caseversion) AS version FROM us_demo GROUP BY caseid),
latest AS (
  SELECT DISTINCT d.primaryid, d.caseid FROM us_demo d JOIN top t ON d.caseid = t.caseid
  WHERE d.caseversion IS NOT DISTINCT FROM t.version),
drugs AS (
  SELECT DISTINCT g.caseid, rtrim(g.prod_ai, ' ') AS prod_ai FROM us_drug g JOIN latest USING (primaryid, caseid)
  WHERE rtrim(g.role_cod, ' ') IN ('PS', 'SS') AND rtrim(g.prod_ai, ' ') <> ''),
terms AS (
  SELECT DISTINCT r.caseid, rtrim(r.pt, ' ') AS pt FROM us_reac r JOIN latest USING (primaryid, caseid)
  WHERE rtrim(r.pt, ' ') <> ''),
cases AS (SELECT caseid FROM drugs INTERSECT SELECT caseid FROM terms),
n AS (SELECT count(*) AS n FROM cases),
by_drug AS (SELECT prod_ai, count(*) AS k FROM drugs JOIN cases USING (caseid) GROUP BY prod_ai),
by_term AS (SELECT pt, count(*) AS k FROM terms JOIN cases USING (caseid) GROUP BY pt),
pairs AS (SELECT prod_ai, pt, count(*) AS a FROM drugs JOIN terms USING (caseid) GROUP BY prod_ai, pt),
cells AS (
  SELECT prod_ai, pt, a, g.k - a AS b, t.k - a AS c, n - g.k - t.k + a AS d
  FROM pairs JOIN by_drug g USING (prod_ai) JOIN by_term t USING (pt) CROSS JOIN n),
scored AS (
  SELECT *, log2((a + 0.5) / (CAST(a + b AS DOUBLE) * (a + c) / (a + b + c + d) + 0.5)) AS ic FROM cells),
bounded AS (SELECT *, ic - 3.3 * (a + 0.5) ** -0.5 - 2 * (a + 0.5) ** -1.5 AS ic_lower FROM scored)
SELECT *, CAST(ic_lower > 0 AS INTEGER) AS signal FROM bounded"""

US_INTERACTION_SCREEN = """
WITH top AS (SELECT caseid, max(caseversion) AS version FROM us_demo GROUP BY caseid),
latest AS (
  SELECT DISTINCT d.primaryid, d.caseid FROM us_demo d JOIN top t ON d.caseid = t.caseid
  WHERE d.caseversion IS NOT DISTINCT FROM t.version),
all_drugs AS (
  SELECT DISTINCT g.caseid, rtrim(g.prod_ai, ' ') AS drug FROM us_drug g JOIN latest USING (primaryid, caseid)
  WHERE rtrim(g.role_cod, ' ') IN ('PS', 'SS', 'I') AND rtrim(g.prod_ai, ' ') <> ''),
all_terms AS (
  SELECT DISTINCT r.caseid, rtrim(r.pt, ' ') AS pt FROM us_reac r JOIN latest USING (primaryid, caseid)
  WHERE rtrim(r.pt, ' ') <> ''),
drugs AS (SELECT * FROM all_drugs WHERE caseid IN (SELECT caseid FROM all_terms)),
terms AS (SELECT * FROM all_terms WHERE caseid IN (SELECT caseid FROM all_drugs)),
pairs AS (SELECT x.caseid, x.drug AS drug_1, y.drug AS drug_2 FROM drugs x JOIN drugs y ON x.caseid = y.caseid AND x.drug < y.drug),
n AS (SELECT count(DISTINCT caseid) AS n FROM drugs),
by_drug AS (SELECT drug, count(*) AS k FROM drugs GROUP BY drug),
by_term AS (SELECT pt, count(*) AS k FROM terms GROUP BY pt),
by_both AS (SELECT drug_1, drug_2, count(*) AS both_drugs FROM pairs GROUP BY ALL),
drug_term AS (SELECT drug, pt, count(*) AS k FROM drugs JOIN terms USING (caseid) GROUP BY ALL),
together AS (SELECT drug_1, drug_2, pt, count(*) AS a FROM pairs JOIN terms USING (caseid) GROUP BY ALL),
cells AS (
  SELECT t.*, both_drugs, u.k - a AS y1, v.k - a AS y2, p.k - u.k - v.k + a AS y0,
    g.k - both_drugs AS m1, h.k - both_drugs AS m2, n - g.k - h.k + both_drugs AS m0
  FROM together t JOIN by_both USING (drug_1, drug_2) JOIN by_term p USING (pt) CROSS JOIN n
  JOIN drug_term u ON u.drug = drug_1 AND u.pt = t.pt JOIN drug_term v ON v.drug = drug_2 AND v.pt = t.pt
  JOIN by_drug g ON g.drug = drug_1 JOIN by_drug h ON h.drug = drug_2),
odds AS (
  SELECT *, (m0 > 0 AND y0 = m0) OR (m1 > 0 AND y1 = m1) OR (m2 > 0 AND y2 = m2) AS certain,
    CASE WHEN y0 < m0 THEN y0 / (m0 - y0) ELSE 0 END AS o0, CASE WHEN y1 < m1 THEN y1 / (m1 - y1) ELSE 0 END AS o1,
    CASE WHEN y2 < m2 THEN y2 / (m2 - y2) ELSE 0 END AS o2 FROM cells),
summed AS (SELECT *, greatest(o0, o1) + greatest(o0, o2) - o0 AS o FROM odds),
expectation AS (SELECT *, CASE WHEN certain THEN both_drugs ELSE both_drugs * o / (1 + o) END AS expected FROM summed),
scored AS (SELECT *, log2((a + 0.5) / (expected + 0.5)) AS omega FROM expectation),
bounded AS (SELECT *, omega - 3.3 * (a + 0.5) ** -0.5 - 2 * (a + 0.5) ** -1.5 AS omega_lower FROM scored)
SELECT drug_1, drug_2, pt, a, both_drugs, expected, omega, omega_lower, CAST(omega_lower > 0 AS INTEGER) AS signal FROM bounded"""
