"""Cohort selection and drug-event pairing.

Prefix tests use ``startswith``, which Spark pushes into the Parquet scan, so the drug
table is cut down to the study and comparator drugs before any join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.lookups import MAX_BROADCAST_ROWS


def suspect_drugs(drugs: DataFrame, role_col: str, roles) -> DataFrame:
    """Keep drug rows whose role is one of ``roles`` (suspected drugs)."""
    return drugs.where(F.col(role_col).isin(list(roles)))


def cohort_condition(name_col: str, study: str, comparator: str) -> Column:
    """Case-sensitive prefix test for the study drug or the comparator."""
    c = F.col(name_col)
    return c.startswith(study) | c.startswith(comparator)


def select_cohort(df: DataFrame, name_col: str, study: str, comparator: str) -> DataFrame:
    """Keep rows whose drug name starts with either prefix; leading blanks are not removed."""
    return df.where(cohort_condition(name_col, study, comparator))


def broadcast_keys(rows: DataFrame, cols: list[str],
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """The distinct ``cols`` of ``rows`` when there are at most ``max_rows`` of them.

    Only the reports naming the study drug or the comparator matter downstream, a small
    slice of every report table.  Their key set is computed once, written as a small
    table under the shared work folder and counted from it; a set within the bound is
    returned for :func:`restrict_to_keys`, a larger one gives None.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "cohort_keys")
    rows.select(*cols).distinct().write.parquet(path)
    keys = spark.read.parquet(path)
    return keys if keys.count() <= max_rows else None


def restrict_to_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose key columns occur in ``keys``, cut before any shuffle.

    The key set is broadcast and ``df`` is filtered by a semi-join inside its own scan
    stage, so the bulk of a large table is never shuffled.  With ``keys`` None (the set
    failed the size check) ``df`` is returned as it is, and the caller's own join on the
    same keys does the filtering by shuffle.  Use it only where that join is inner on the
    keys, or a left join whose driving rows all carry keys of ``keys``.
    """
    if keys is None:
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")


def assign_arm(name_col: str, study: str) -> Column:
    """``study_drug``: 1 for the study prefix, 0 for the comparator."""
    return F.when(F.col(name_col).startswith(study), 1).otherwise(0).cast("int")


def pair_condition(start: str, onset: str) -> Column:
    """A drug and an event pair up when the drug has no start date, or when both dates are
    present and the drug started on or before the onset.  A start with no onset fails."""
    return F.col(start).isNull() | (F.col(start) <= F.col(onset))


def drug_event_candidates(drugs: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Every drug row joined to every event row of the same report."""
    return drugs.join(events, key, "inner")


def drug_event_pairs(drugs: DataFrame, events: DataFrame, key: str, start: str, onset: str,
                     grain: list[str]) -> DataFrame:
    """Distinct drug-event pairs of the same report that pass :func:`pair_condition`.

    ``grain`` lists the output columns; exact repeats collapse.  The distinct runs on
    the join's output partitioning (the report key is part of the grain), so it adds no
    shuffle of its own.
    """
    return (drug_event_candidates(drugs, events, key)
            .where(pair_condition(start, onset))
            .select(*grain).distinct())


def rejected_pairs(drugs: DataFrame, events: DataFrame, key: str, start: str, onset: str,
                   grain: list[str]) -> DataFrame:
    """The complement of :func:`drug_event_pairs` with a ``reason``:
    ``no_onset`` (start present, onset missing) or ``onset_before_start``."""
    cand = drug_event_candidates(drugs, events, key)
    reason = (F.when(F.col(start).isNotNull() & F.col(onset).isNull(), "no_onset")
              .when(F.col(onset) < F.col(start), "onset_before_start"))
    return (cand.select(*grain, reason.alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())
