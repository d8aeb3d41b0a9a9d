"""Version chains: find the latest version of every case.

A case is a chain of an initial report and its follow-ups.  The latest reports of a case
are all reports at its highest version; ties all survive.  The highest version is found
with a grouped ``max`` (partially aggregated before the shuffle, so a case holding a
large share of all rows costs one row per input partition) and joined back on
``(case, version)`` with null-safe equality, so a case whose versions are all NULL keeps
every report.  The join is an equi-join that adaptive execution can split when one case
is very large, unlike a window over the case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_keys(group: DataFrame, report: str = "kd_no", case: str = "grp",
                 version: str = "seq", reason: str = "trc_rpt_rsn_cd") -> DataFrame:
    """Fill the blanks of initial reports: ``case_id`` defaults to the report's own id,
    ``version`` to 1 and ``reason`` (follow-up reason) to 0."""
    return group.select(
        F.col(report),
        F.coalesce(F.col(case), F.col(report)).alias("case_id"),
        F.coalesce(F.col(version), F.lit(1)).cast("int").alias("version"),
        F.coalesce(F.col(reason), F.lit(0)).cast("int").alias("reason"),
    )


def _case_maxima(df: DataFrame, case: str, version: str) -> DataFrame:
    return df.groupBy(F.col(case).alias("_case")).agg(F.max(version).alias("_max_version"))


def _latest_condition(df: DataFrame, maxima: DataFrame, case: str, version: str):
    return (df[case] == maxima["_case"]) & df[version].eqNullSafe(maxima["_max_version"])


def latest_rows(df: DataFrame, case: str, version: str) -> DataFrame:
    """Rows of ``df`` at the highest ``version`` of their ``case`` (ties kept)."""
    maxima = _case_maxima(df, case, version)
    return df.join(maxima, _latest_condition(df, maxima, case, version), "left_semi")


def flag_latest(df: DataFrame, case: str, version: str, flag: str = "is_latest") -> DataFrame:
    """Every row of ``df`` with a boolean ``flag``: is it at its case's highest version?"""
    maxima = _case_maxima(df, case, version)
    joined = df.join(maxima, df[case] == maxima["_case"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(df[version].eqNullSafe(maxima["_max_version"]), F.lit(False)).alias(flag))


def ties_at_latest(keys: DataFrame, case: str = "case_id", version: str = "version") -> DataFrame:
    """Cases whose highest version is shared by more than one report.

    Counts per ``(case, version)`` are aggregated first; ``max_by`` then picks the count
    at the highest version, all without a window over the case.
    """
    per_version = keys.groupBy(case, version).agg(F.count(F.lit(1)).alias("reports"))
    top = per_version.groupBy(case).agg(
        F.max(version).alias(version),
        F.max_by("reports", version).alias("reports"))
    return top.where(F.col("reports") > 1)
