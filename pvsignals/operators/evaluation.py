"""Evaluation of scored rows: exact ROC AUC, ROC curve, threshold choice and signals.

Scored rows are grouped by distinct score first, so every step after that works on one
row per (model, score); only those grouped tables are ordered by score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

#: Ranges that scores are cut into for running sums.
RANGES = 64


def _score_counts(scores: DataFrame, score: str, label: str, by) -> DataFrame:
    return scores.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))


def _with_totals(rows: DataFrame, totals: DataFrame, by) -> DataFrame:
    """``rows`` with their group's row of ``totals``, which has one row per group."""
    if not by:
        return rows.crossJoin(F.broadcast(totals))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in by]
    return rows.join(totals.withColumnsRenamed({name: f"_{name}" for name in by}), same).drop(*(f"_{name}" for name in by))


def _cumulative(scores: DataFrame, score: str, label: str, by) -> DataFrame:
    """Per (by, distinct score t): ``tp`` and ``fp`` = label-1 and label-0 rows scoring
    ``>= t``, ``P`` and ``N`` the label totals, and the counts at ``t`` itself.

    Scores are cut into ranges of about as many distinct scores.  Sums run within a range,
    and those of the ranges above are added, so no task orders all scores.
    """
    # scored rows may be costly to compute: their counts are kept for the steps below
    counts = checkpointed(_score_counts(scores, score, label, by))
    edges = counts.agg(F.coalesce(F.percentile_approx("threshold", [k / RANGES for k in range(1, RANGES)], 10_000), F.array()).alias("_edges"))
    above = F.size(F.filter("_edges", lambda edge: edge > F.col("threshold")))
    placed = counts.crossJoin(F.broadcast(edges)).withColumn("_range", F.when(F.col("threshold").isNull(), RANGES).otherwise(above)).drop("_edges")
    ranges = (placed.groupBy(*by, "_range").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
              .groupBy(*by).agg(F.collect_list(F.struct("_range", "pos", "neg")).alias("_ranges")))

    def total(name: str, higher: bool = False) -> Column:
        chosen = F.filter("_ranges", lambda part: part["_range"] < F.col("_range")) if higher else F.col("_ranges")
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda so_far, part: so_far + part[name])

    down = Window.partitionBy(*by, "_range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    return _with_totals(placed, ranges, by).select(
        *by, "threshold", "pos", "neg",
        (F.sum("pos").over(down) + total("pos", higher=True)).alias("tp"), (F.sum("neg").over(down) + total("neg", higher=True)).alias("fp"),
        total("pos").alias("P"), total("neg").alias("N"))


def roc_auc(scores: DataFrame, score: str = "probability", label: str = "label",
            by=("model",)) -> DataFrame:
    """Exact area under the ROC curve per group: the chance that a random label-1 row
    scores above a random label-0 row, ties worth one half (NULL when a label is
    absent).  Also ``rows``."""
    c = _cumulative(scores, score, label, by)
    # Label-0 rows strictly below t = N - fp; ties at t count one half.
    wins = F.col("pos") * ((F.col("N") - F.col("fp")) + F.col("neg") / 2.0)
    return c.groupBy(*by).agg(
        F.try_divide(F.sum(wins), F.first("P") * F.first("N")).cast("double").alias("auc"),
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("rows"))


def roc_curve(scores: DataFrame, score: str = "probability", label: str = "label",
              by=("model",), counts: bool = False) -> DataFrame:
    """``fpr`` and ``tpr`` at every distinct score ``threshold`` (rows scoring ``>= t``);
    a rate whose label is absent is NULL."""
    c = _cumulative(scores, score, label, by)
    out = [*by, F.col("threshold").cast("double").alias("threshold"),
           F.try_divide(F.col("fp"), F.col("N")).cast("double").alias("fpr"),
           F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("tpr")]
    if counts:
        out += ["tp", "fp", "P", "N"]
    return c.select(*out)


def optimal_threshold(curve: DataFrame, by=("model",)) -> DataFrame:
    """Per group the threshold with the largest Youden's J = tpr - fpr; ties go to the
    highest threshold.  ``curve`` must carry the counts (``roc_curve(counts=True)``), so
    that J is compared exactly as ``tp * N - fp * P``."""
    key = F.struct((F.col("tp") * F.col("N") - F.col("fp") * F.col("P")).alias("j"),
                   F.col("threshold").alias("t"))
    best = curve.groupBy(*by).agg(F.max(key).alias("best"))
    return best.select(*by, F.col("best.t").alias("threshold")).join(
        curve.select(*by, "threshold", (F.col("tpr") - F.col("fpr")).alias("j")),
        [*by, "threshold"])


def flag(probability: Column | str, threshold) -> Column:
    """1 when the probability reaches the threshold, else 0; NULL stays NULL."""
    p = F.col(probability) if isinstance(probability, str) else probability
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(p.isNotNull(), (p >= t).cast("int"))


def first_flagged(per_year: DataFrame, keys: list[str], year: str = "as_of_year",
                  signal: str = "signal") -> DataFrame:
    """Per key: the first year with signal 1 (NULL if never) and the years scored."""
    return per_year.groupBy(*keys).agg(
        F.min(F.when(F.col(signal) == 1, F.col(year))).cast("int").alias("first_year"),
        F.count_distinct(year).cast("int").alias("years_scored"))
