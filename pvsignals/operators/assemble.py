"""Assemble labelled feature datasets and split them into training and prediction sets.

The per-event features (two-by-two cells and covariate counts) are inner-joined by
event to the label lookup and the organ-class lookup.  An event with no label or no
organ class is lost; an event with two organ classes or two different labels gives one
row per combination; exact repeats collapse.  Both lookups are dictionaries, joined by
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.lookups import bounded_broadcast

CELLS = ["a", "b", "c", "d"]


def assemble_dataset(features: DataFrame, labels: DataFrame, organ_classes: DataFrame,
                     event: str, covariates: list[str], by=(), event_out: str | None = None,
                     label_filter: Column | None = None) -> DataFrame:
    """``by..., event, label, a, b, c, d, soc1, covariates...`` for every labelled event.

    ``labels`` has ``event, label`` and ``organ_classes`` has ``event, soc1``; their
    event keys must already match the type of ``features[event]``.  ``label_filter`` is
    applied to the labels before the join.
    """
    lab = labels if label_filter is None else labels.where(label_filter)
    lab = bounded_broadcast(lab.select(F.col("event").alias(event), "label").distinct())
    soc = bounded_broadcast(organ_classes.select(F.col("event").alias(event), "soc1").distinct())
    out_name = event_out or event
    joined = features.join(lab, event).join(soc, event)
    return joined.select(*by, F.col(event).alias(out_name), "label", *CELLS, "soc1",
                         *covariates).distinct()


def training_labels(as_written: bool = False) -> Column:
    """Labels of the training set: 0 and 1.  ``as_written`` also lets a missing label in,
    as the original ``label ^= 2`` test did."""
    label = F.col("label")
    return ~label.eqNullSafe(F.lit(2)) if as_written else label.isin(0, 1)


def prediction_labels() -> Column:
    """Label 2: events whose causality is still unknown."""
    return F.col("label") == 2


def split_by_label(dataset: DataFrame, as_written: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(training, prediction)`` from one assembled dataset."""
    return dataset.where(training_labels(as_written)), dataset.where(prediction_labels())


def by_frequency(df: DataFrame, event: str) -> DataFrame:
    """Events sorted by ``a`` descending, ties by event: for reports only."""
    return df.orderBy(F.desc("a"), F.col(event))


def frequency_rank(df: DataFrame, count: str = "a") -> DataFrame:
    """``rank`` = 1 + the number of rows with a strictly larger ``count``.

    Ranks are computed on the table of distinct count values, whose size is bounded by
    both the number of rows and sqrt(2 * total count) (distinct positive integers summing
    to N number at most sqrt(2N)), and joined back; the rows themselves are never
    gathered in one task.
    """
    values = df.groupBy(count).agg(F.count(F.lit(1)).alias("_rows"))
    # Distinct count values only: small by the bound above.
    w = Window.orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(count, (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1)
                          .cast("bigint").alias("rank"))
    return df.join(ranks, count)
