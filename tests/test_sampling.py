"""Splits, folds, nearest neighbours and SMOTE against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvsignals.operators import sampling
from pvsignals.operators.neighbours import approximate_neighbours


def _points(spark, n, dim=4, seed=1, dup=True):
    rng = random.Random(seed)
    rows = [(i, [float(rng.randint(0, 6)) for _ in range(dim)]) for i in range(n)]
    if dup:
        # Repeated vectors and ties in distance are the odd cases of a neighbour search.
        rows[1] = (1, list(rows[0][1]))
        rows[2] = (2, list(rows[0][1]))
    return spark.createDataFrame(rows, "pid BIGINT, vec ARRAY<DOUBLE>"), rows


def _brute_neighbours(rows, k):
    out = {}
    for pid, v in rows:
        d = sorted((math.dist(v, w), qid) for qid, w in rows if qid != pid)
        out[pid] = [(qid, dist) for dist, qid in d[:k]]
    return out


@pytest.mark.parametrize("n,buckets", [(40, 1), (120, 4), (300, 8)])
def test_nearest_neighbours_exact(spark, n, buckets):
    df, rows = _points(spark, n)
    got = sampling.nearest_neighbours(df, k=5, buckets=buckets).collect()
    expect = _brute_neighbours(rows, 5)
    by_pid = {}
    for r in got:
        by_pid.setdefault(r["pid"], []).append((r["rank"], r["nid"], r["dist"]))
    assert set(by_pid) == set(expect)
    for pid, lst in by_pid.items():
        lst.sort()
        assert [rank for rank, _, _ in lst] == list(range(5))
        assert [nid for _, nid, _ in lst] == [q for q, _ in expect[pid]]
        assert [d for _, _, d in lst] == pytest.approx([d for _, d in expect[pid]])


def test_nearest_neighbours_exact_with_a_hot_vector(spark):
    # A third of the points share one vector and a few more share another, with ids
    # shuffled so that copies of a vector are not contiguous.
    rng = random.Random(7)
    ids = list(range(240))
    rng.shuffle(ids)
    rows = [(pid, [2.0, 3.0, 1.0]) for pid in ids[:80]]
    rows += [(pid, [0.0, 1.0, 4.0]) for pid in ids[80:87]]
    rows += [(pid, [float(rng.randint(0, 5)) for _ in range(3)]) for pid in ids[87:]]
    df = spark.createDataFrame(rows, "pid BIGINT, vec ARRAY<DOUBLE>")
    got = sampling.nearest_neighbours(df, k=5, buckets=4).collect()
    expect = _brute_neighbours(rows, 5)
    by_pid = {}
    for r in got:
        by_pid.setdefault(r["pid"], []).append((r["rank"], r["nid"]))
    assert {pid: [nid for _, nid in sorted(lst)] for pid, lst in by_pid.items()} == \
        {pid: [q for q, _ in lst] for pid, lst in expect.items()}


def test_nearest_neighbours_needs_more_points_than_k(spark):
    df, _ = _points(spark, 5, dup=False)
    with pytest.raises(ValueError):
        sampling.nearest_neighbours(df, k=5)


def _labelled(spark, n, share_one=0.3, seed=3):
    rng = random.Random(seed)
    rows = [(f"e{i:04d}", 1 if rng.random() < share_one else 0,
             [float(rng.randint(0, 9)), float(rng.randint(0, 3)), rng.random()])
            for i in range(n)]
    return spark.createDataFrame(rows, "event STRING, label INT, features ARRAY<DOUBLE>"), rows


@pytest.mark.parametrize("n", [1, 7, 100, 403])
def test_holdout_split_exact_size(spark, n):
    df, _ = _labelled(spark, n)
    out = sampling.holdout_split(df, ["event", "label"], 0.25, 200).collect()
    assert len(out) == n
    assert sum(r["part"] == "test" for r in out) == math.ceil(0.25 * n)


def test_holdout_split_ignores_partitioning(spark):
    df, _ = _labelled(spark, 250)
    a = {(r["event"], r["part"]) for r in
         sampling.holdout_split(df.repartition(1), ["event", "label"], 0.25, 200).collect()}
    b = {(r["event"], r["part"]) for r in
         sampling.holdout_split(df.repartition(7, "event"), ["event", "label"], 0.25, 200)
         .collect()}
    c = {(r["event"], r["part"]) for r in
         sampling.holdout_split(df, ["event", "label"], 0.25, 201).collect()}
    assert a == b
    assert a != c


def test_stratified_folds_balanced(spark):
    df, rows = _labelled(spark, 333)
    out = sampling.stratified_folds(df, ["event"], "label", 5).collect()
    assert len(out) == len(rows)
    for label in (0, 1):
        sizes = [sum(1 for r in out if r["label"] == label and r["fold"] == f)
                 for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = sampling.stratified_folds(df.repartition(3), ["event"], "label", 5).collect()
    assert {(r["event"], r["fold"]) for r in out} == {(r["event"], r["fold"]) for r in again}


def test_smote_balances_and_interpolates(spark):
    df, rows = _labelled(spark, 120, share_one=0.25)
    out = sampling.smote(df, ["event"], "features", "label", 5, 0).collect()
    counts = {v: sum(1 for r in rows if r[1] == v) for v in (0, 1)}
    minority = min(counts, key=counts.get)
    after = {v: sum(1 for r in out if r["label"] == v) for v in (0, 1)}
    assert after[0] == after[1] == max(counts.values())
    originals = sorted((r["event"], r["label"], tuple(r["features"]))
                       for r in out if not r["synthetic"])
    assert originals == sorted((e, lab, tuple(f)) for e, lab, f in rows)
    minor = [(e, f) for e, lab, f in rows if lab == minority]
    vec = dict(minor)
    for r in out:
        if not r["synthetic"]:
            continue
        assert r["label"] == minority
        x = np.array(vec[r["event"]])
        near = sorted((math.dist(vec[r["event"]], f), e) for e, f in minor if e != r["event"])
        # The vector lies on the segment from x to one of x's 5 nearest minority rows
        # (ties at the fifth distance may admit any of the tied rows).
        limit = near[4][0]
        s = np.array(r["features"])
        ok = False
        for d, e in near:
            if d > limit + 1e-9:
                break
            y = np.array(vec[e])
            diff = y - x
            if not diff.any():
                ok = ok or np.allclose(s, x)
                continue
            u = float(np.dot(s - x, diff) / np.dot(diff, diff))
            ok = ok or (-1e-12 <= u < 1 and np.allclose(x + u * diff, s))
        assert ok, r


def test_smote_repeatable(spark):
    df, _ = _labelled(spark, 90)
    a = sorted(tuple(r["features"]) for r in
               sampling.smote(df, ["event"], "features", "label", 5, 0).collect())
    b = sorted(tuple(r["features"]) for r in
               sampling.smote(df.repartition(5), ["event"], "features", "label", 5, 0).collect())
    assert a == b


def test_smote_fails_on_tiny_minority(spark):
    rows = [(f"e{i}", 1 if i < 5 else 0, [float(i)]) for i in range(20)]
    df = spark.createDataFrame(rows, "event STRING, label INT, features ARRAY<DOUBLE>")
    with pytest.raises(ValueError):
        sampling.smote(df, ["event"], "features", "label", 5, 0)


def test_class_balance_counts(spark):
    df, rows = _labelled(spark, 60)
    after = sampling.smote(df, ["event"], "features", "label", 5, 0)
    got = {(r["stage"], r["label"]): r["rows"]
           for r in sampling.class_balance(df, after).collect()}
    n1 = sum(1 for r in rows if r[1] == 1)
    assert got[("before", 1)] == n1 and got[("before", 0)] == 60 - n1
    assert got[("after", 0)] == got[("after", 1)] == max(n1, 60 - n1)
    only_zero = df.where(F.col("label") == 0)
    got = {(r["stage"], r["label"]): r["rows"]
           for r in sampling.class_balance(only_zero, only_zero).collect()}
    assert got[("before", 1)] == 0 and got[("after", 1)] == 0


def _share_within_kth(found, points, k):
    """How many of the found neighbours are no farther than the true k-th one, and whether all rows have k others."""
    vectors = np.array([vec for _, vec in points])
    place = {pid: n for n, (pid, _) in enumerate(points)}
    kth = {pid: np.sort(np.linalg.norm(vectors - vectors[n], axis=1))[k] for pid, n in place.items()}
    by_pid = {}
    for row in found:
        assert row["dist"] == pytest.approx(math.dist(vectors[place[row["pid"]]], vectors[place[row["nid"]]]))
        by_pid.setdefault(row["pid"], {})[row["rank"]] = row["nid"]
    assert by_pid.keys() == place.keys()
    assert all(sorted(own) == list(range(k)) and len({*own.values(), pid}) == k + 1 for pid, own in by_pid.items())
    return sum(row["dist"] <= kth[row["pid"]] + 1e-9 for row in found) / len(found)


def test_approximate_neighbours_are_near(spark):
    df, rows = _points(spark, 400, dim=5, seed=9)
    assert _share_within_kth(approximate_neighbours(df, k=5).collect(), rows, 5) > 0.9


def test_approximate_neighbours_of_counts_that_are_often_equal(spark):
    """Half of all points are one vector, and most others have small counts."""
    draw = np.random.default_rng(5)
    counts = np.minimum(draw.pareto(0.6, (3000, 4)), 1e5).astype(int).astype(float)
    counts[::2] = [1, 0, 0, 900]
    rows = [(n, vec) for n, vec in enumerate(counts.tolist())]
    df = spark.createDataFrame(rows, "pid BIGINT, vec ARRAY<DOUBLE>").repartition(7)
    assert _share_within_kth(approximate_neighbours(df, k=5).collect(), rows, 5) > 0.9


def test_approximate_neighbours_of_few_points_are_exact(spark):
    """A tight cluster and far outliers, all within reach of each other."""
    rows = [(i, [i % 3 * 0.01, i * 1e-4]) for i in range(20)] + [(100 + i, [1000.0 * (i + 1), -500.0 * i]) for i in range(3)]
    df = spark.createDataFrame(rows, "pid BIGINT, vec ARRAY<DOUBLE>").coalesce(1)
    assert _share_within_kth(approximate_neighbours(df, k=5).collect(), rows, 5) == 1
    with pytest.raises(ValueError):
        approximate_neighbours(df.limit(5), k=5)
