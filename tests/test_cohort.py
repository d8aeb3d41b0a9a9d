"""Cohort key pre-filter: a size-checked broadcast semi-join, or nothing beyond the bound."""

from __future__ import annotations

from pvsignals.operators.cohort import broadcast_keys, restrict_to_keys


def _tables(spark):
    # Repeated keys, a NULL key and keys found on one side only.
    cohort = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "b"), (2, 20, "a"), (None, 30, "a"), (5, 50, "c")],
        "primaryid BIGINT, caseid BIGINT, drug STRING")
    big = spark.createDataFrame(
        [(1, 10, "x"), (1, 10, "x"), (1, 11, "y"), (2, 20, "z"), (3, 30, "w"),
         (None, 30, "v"), (None, None, "u"), (5, 50, None)],
        "primaryid BIGINT, caseid BIGINT, pt STRING")
    return cohort, big


def test_within_bound_equals_the_semi_join(spark):
    cohort, big = _tables(spark)
    keys = broadcast_keys(cohort, ["primaryid", "caseid"])
    assert keys is not None
    got = sorted(restrict_to_keys(big, keys).collect())
    want = sorted(big.join(cohort.select("primaryid", "caseid"),
                           ["primaryid", "caseid"], "left_semi").collect())
    assert got == want
    # Repeated rows of the big table survive; NULL keys never match.
    assert got.count((1, 10, "x")) == 2
    assert all(r["primaryid"] is not None for r in got)


def test_single_column_keys(spark):
    cohort, big = _tables(spark)
    keys = broadcast_keys(cohort, ["caseid"])
    got = sorted(r["pt"] or "" for r in restrict_to_keys(big, keys).collect())
    assert got == sorted(["x", "x", "z", "w", "v", ""])


def test_beyond_bound_leaves_the_table_whole(spark):
    cohort, big = _tables(spark)
    keys = broadcast_keys(cohort, ["primaryid", "caseid"], max_rows=2)
    assert keys is None
    assert sorted(restrict_to_keys(big, keys).collect(), key=str) == \
        sorted(big.collect(), key=str)
