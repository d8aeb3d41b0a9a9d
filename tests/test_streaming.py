"""Streaming jobs on small landing folders the tests fill quarter by quarter."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from pvsignals.plans import us
from pvsignals.sources.tables import US_SCHEMAS
from pvsignals.streaming.contingency import TABLES, follow_contingency, published_quarters
from pvsignals.streaming.latest_versions import follow_latest_versions, latest, processed_quarters

# Made-up filed case versions: (primaryid, caseid, caseversion, age, sex, year, quarter).
# Case 1 gets a follow-up, case 2 is refiled unchanged, case 3 gets an older version late.
DEMO = [
    (101, 1, 1, 40.0, "M", 2014, 1), (201, 2, 1, 30.0, "F", 2014, 1),
    (102, 1, 2, 41.0, "M", 2014, 2), (201, 2, 1, 30.0, "F", 2014, 2),
    (303, 3, 3, 50.0, "F", 2014, 2), (302, 3, 2, 49.0, None, 2014, 3),
    (401, 4, 1, None, "", 2014, 3),
]


def _demo_rows():
    return [(p, c, v, a, "YR" if a is not None else None, s, "MD", "70", y, q)
            for p, c, v, a, s, y, q in DEMO]


def _land(spark, folder, table, rows, schema, period, order):
    df = spark.createDataFrame(rows, schema).where(
        (F.col("year") == period[0]) & (F.col("quarter") == period[1]))
    staging = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(n for n in sorted(os.listdir(staging)) if n.endswith(".parquet")):
        target = os.path.join(folder, f"{table}-{period[0]}Q{period[1]}-{i}.parquet")
        os.replace(os.path.join(staging, name), target)
        stamp = 1_600_000_000 + order
        os.utime(target, (stamp, stamp))


def _latest_brute(upto):
    seen = [r for r in DEMO if (r[5], r[6]) <= upto]
    best = {}
    for r in seen:
        best[r[1]] = max(best.get(r[1], 0), r[2])
    return sorted({(r[0], r[1], r[3], r[4] or None) for r in seen if r[2] == best[r[1]]},
                  key=str)


def test_latest_versions_follow_quarters(spark):
    run = tempfile.mkdtemp(prefix="latest-")
    landing, table = f"{run}/landing", f"{run}/table"
    periods = [(2014, 1), (2014, 2), (2014, 3)]
    for i, period in enumerate(periods):
        _land(spark, landing, "us_demo", _demo_rows(), US_SCHEMAS["us_demo"], period, i)
        got = follow_latest_versions(spark, landing, table)
        rows = sorted({(r["primaryid"], r["caseid"], r["age"], r["sex"]) for r in got.collect()},
                      key=str)
        assert rows == _latest_brute(period)
    again = follow_latest_versions(spark, landing, table)
    assert again.count() == len(_latest_brute(periods[-1]))
    logged = processed_quarters(spark, table).select("year", "quarter").collect()
    assert sorted(tuple(r) for r in logged) == periods


def _report_rows():
    """Made-up drug, reaction, outcome and source rows for the cases above."""
    drug = [(101, 1, "PS", "ZELMAB", 2014, 1), (201, 2, "PS", "CORVATREX", 2014, 1),
            (102, 1, "SS", "ZELMAB", 2014, 2), (201, 2, "PS", "CORVATREX", 2014, 2),
            (303, 3, "PS", "ZELMAB", 2014, 2), (302, 3, "PS", "ZELMAB", 2014, 3),
            (401, 4, "PS", "ZELMAB", 2014, 3)]
    reac = [(101, 1, "Rash", 2014, 1), (201, 2, "Rash", 2014, 1), (102, 1, "Fever", 2014, 2),
            (201, 2, "Rash", 2014, 2), (303, 3, "Rash ", 2014, 2), (302, 3, "Cough", 2014, 3)]
    outc = [(102, 1, "HO", 2014, 2), (303, 3, "DE", 2014, 2)]
    rpsr = [(201, 2, "HP", 2014, 1)]
    return {"us_demo": _demo_rows(), "us_drug": drug, "us_reac": reac, "us_outc": outc,
            "us_rpsr": rpsr}


def _batch_counts(spark, root, rows, upto):
    """Counts of the batch job over the rows for which ``upto`` holds."""
    for t in TABLES:
        kept = [row for row in rows[t] if upto(t, row[-2:])]
        spark.createDataFrame(kept, US_SCHEMAS[t]).write.parquet(f"{root}/{t}.parquet")
    return sorted(map(tuple, us.us_contingency(spark, root).collect()), key=str)


def test_incremental_counts_equal_batch(spark):
    run = tempfile.mkdtemp(prefix="counts-")
    rows = _report_rows()
    landing = {t: f"{run}/landing/{t}" for t in TABLES}
    for i, period in enumerate([(2014, 1), (2014, 2), (2014, 3)]):
        for t in TABLES:
            if t != "us_demo":
                _land(spark, landing[t], t, rows[t], US_SCHEMAS[t], period, i)
        time.sleep(0.01)
        _land(spark, landing["us_demo"], "us_demo", rows["us_demo"], US_SCHEMAS["us_demo"],
              period, i)
        follow_contingency(spark, landing, f"{run}/state", f"{run}/out")
    got = follow_contingency(spark, landing, f"{run}/state", f"{run}/out")
    assert sorted(map(tuple, got.collect()), key=str) == _batch_counts(spark, f"{run}/tables", rows, lambda t, period: True)
    assert published_quarters(spark, f"{run}/out").count() == 3


def test_late_files_are_counted_and_take_nothing_back(spark):
    """The second quarter lands first and without its drugs; then the first, then the drugs."""
    run = tempfile.mkdtemp(prefix="late-")
    rows, first, second = _report_rows(), (2014, 1), (2014, 2)
    landing = {t: f"{run}/landing/{t}" for t in TABLES}
    os.makedirs(landing["us_drug"])
    waves = [[(t, second) for t in TABLES if t != "us_drug"], [(t, first) for t in TABLES], [("us_drug", second)]]
    landed = set()
    for i, wave in enumerate(waves):
        for table, period in wave:
            _land(spark, landing[table], table, rows[table], US_SCHEMAS[table], period, i)
            landed.add((table, period))
        if i:
            got = follow_contingency(spark, landing, f"{run}/state", f"{run}/out")
            want = _batch_counts(spark, f"{run}/tables{i}", rows, lambda t, period: (t, period) in landed)
            assert sorted(map(tuple, got.collect()), key=str) == want
        else:
            follow_contingency(spark, landing, f"{run}/state", f"{run}/out")
    assert want
