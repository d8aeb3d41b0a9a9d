"""Two-by-two tables of events against a comparator drug.

For an event E and a grouping (for instance a snapshot year)::

                     event E     all other events
    study drug          a               b
    comparator          c               d

Counts are of rows, not reports.  ``a`` and ``c`` come from one conditional aggregate
per event (partial aggregation before the shuffle absorbs very frequent events).  The
arm totals are taken over *all* events before keeping ``a > 0``, so events seen only
with the comparator still count towards ``d``.  Totals are attached without a window
over the whole table: per group they form a table with one row per group (bounded by
the number of groups, e.g. snapshots), which is broadcast; with no grouping they are a
scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of groups whose totals are broadcast to every task.
MAX_TOTAL_GROUPS = 100_000


def event_arm_counts(rows: DataFrame, event: str, arm: str = "study_drug", by=(),
                     extra: list[Column] = ()) -> DataFrame:
    """Rows per event in the study arm (``a``) and the comparator arm (``c``).

    ``extra`` adds further aggregate columns to the same pass.
    """
    return rows.groupBy(*by, event).agg(
        F.count_if(F.col(arm) == 1).alias("a"),
        F.count_if(F.col(arm) == 0).alias("c"),
        *extra)


def arm_totals(counts: DataFrame, by=(), event: str | None = None) -> DataFrame:
    """Per group: ``n1`` study rows, ``n0`` comparator rows, events in each arm and the
    number of study events also seen with the comparator (``matched``).

    When ``event`` is given, a NULL event is left out of the event counts (but not of the
    row totals); otherwise it counts as one event.
    """
    known = F.col(event).isNotNull() if event else F.lit(True)
    aggs = [
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n0"),
        F.count_if((F.col("a") > 0) & known).alias("events1"),
        F.count_if((F.col("c") > 0) & known).alias("events0"),
        F.count_if((F.col("a") > 0) & (F.col("c") > 0)).alias("matched"),
    ]
    return counts.groupBy(*by).agg(*aggs) if by else counts.agg(*aggs)


def with_totals(counts: DataFrame, by=()) -> DataFrame:
    """``counts`` with its group's totals ``n1, n0, matched`` on every row."""
    totals = arm_totals(counts, by)
    if by:
        # One row per group: bounded by the number of groups, so safe to broadcast.
        return counts.join(F.broadcast(totals.select(*by, "n1", "n0", "matched")), list(by))
    t = totals.select(F.struct("n1", "n0", "matched")).scalar()
    return counts.select("*", t.getField("n1").alias("n1"), t.getField("n0").alias("n0"),
                         t.getField("matched").alias("matched"))


def contingency(counts: DataFrame, event: str, by=(), as_written: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Cells ``a, b, c, d`` per event with ``a > 0``.

    ``b`` is the study total minus ``a`` and ``d`` the comparator total minus ``c``; an
    empty comparator arm has total 0.  ``as_written`` reproduces the original defect in
    which the comparator total is lost, and ``d`` is NULL on every row, when no study
    event of the group also occurs with the comparator.  ``keep`` names extra columns
    of ``counts`` to carry through.
    """
    t = with_totals(counts, by)
    d = F.col("n0") - F.col("c")
    if as_written:
        d = F.when(F.col("matched") > 0, d)
    return (t.where(F.col("a") > 0)
            .select(*by, event, F.col("a").cast("bigint").alias("a"),
                    (F.col("n1") - F.col("a")).cast("bigint").alias("b"),
                    F.col("c").cast("bigint").alias("c"), d.cast("bigint").alias("d"),
                    *keep))
