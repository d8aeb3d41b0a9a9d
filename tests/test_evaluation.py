"""AUC, ROC curve, threshold and signal flags against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pvsignals.operators import evaluation


def _scores(spark, n=200, seed=5, ties=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rng.random() < 0.4 else 0
        s = rng.randint(0, 10) / 10 if ties else rng.random()
        s = min(1.0, s + 0.2 * label)
        rows.append(("m" if i % 2 else "n", label, float(s)))
    return spark.createDataFrame(rows, "model STRING, label INT, probability DOUBLE"), rows


def _brute_auc(pairs):
    pos = [s for lab, s in pairs if lab == 1]
    neg = [s for lab, s in pairs if lab == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("ties", [True, False])
def test_auc_is_exact(spark, ties):
    df, rows = _scores(spark, ties=ties)
    got = {r["model"]: (r["auc"], r["rows"]) for r in evaluation.roc_auc(df).collect()}
    for m in ("m", "n"):
        pairs = [(lab, s) for mm, lab, s in rows if mm == m]
        assert got[m][0] == pytest.approx(_brute_auc(pairs), abs=1e-12)
        assert got[m][1] == len(pairs)


def test_curve_laws(spark):
    df, rows = _scores(spark)
    curve = evaluation.roc_curve(df).collect()
    aucs = {r["model"]: r["auc"] for r in evaluation.roc_auc(df).collect()}
    for m in ("m", "n"):
        pts = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in curve if r["model"] == m),
                     reverse=True)
        assert len(pts) == len({s for mm, _, s in rows if mm == m})
        fprs = [0.0] + [p[1] for p in pts]
        tprs = [0.0] + [p[2] for p in pts]
        assert fprs == sorted(fprs) and tprs == sorted(tprs)
        assert pts[-1][1] == 1.0 and pts[-1][2] == 1.0
        area = sum((fprs[i + 1] - fprs[i]) * (tprs[i + 1] + tprs[i]) / 2
                   for i in range(len(pts)))
        assert area == pytest.approx(aucs[m], abs=1e-12)


def test_optimal_threshold_brute(spark):
    df, rows = _scores(spark)
    curve = evaluation.roc_curve(df, counts=True)
    got = {r["model"]: (r["threshold"], r["j"])
           for r in evaluation.optimal_threshold(curve).collect()}
    for m in ("m", "n"):
        pairs = [(lab, s) for mm, lab, s in rows if mm == m]
        P = sum(lab for lab, _ in pairs)
        N = len(pairs) - P
        best = None
        for t in sorted({s for _, s in pairs}):
            tp = sum(1 for lab, s in pairs if lab == 1 and s >= t)
            fp = sum(1 for lab, s in pairs if lab == 0 and s >= t)
            key = (tp * N - fp * P, t)
            best = key if best is None or key > best else best
        assert got[m][0] == best[1]
        assert got[m][1] == pytest.approx(best[0] / (P * N))


def test_flag_monotone_and_null(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.9,), (None,)], "probability DOUBLE")
    low = [r[0] for r in df.select(evaluation.flag("probability", 0.5)).collect()]
    high = [r[0] for r in df.select(evaluation.flag("probability", 0.8)).collect()]
    assert low == [0, 1, 1, None]
    assert high == [0, 0, 1, None]
    assert all(h is None or h <= lo for h, lo in zip(high, low))


def test_first_flagged(spark):
    rows = [(7, "gbt", 2010, 0), (7, "gbt", 2011, 1), (7, "gbt", 2012, 1),
            (8, "gbt", 2010, 0), (8, "gbt", 2011, None), (9, "forest", 2015, 1)]
    df = spark.createDataFrame(rows, "whoart_arrn INT, model STRING, as_of_year INT, signal INT")
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           evaluation.first_flagged(df, ["whoart_arrn", "model"]).collect()}
    assert got == {(7, "gbt"): (2011, 3), (8, "gbt"): (None, 2), (9, "forest"): (2015, 1)}
    assert df.where(F.col("signal").isNull()).count() == 1
