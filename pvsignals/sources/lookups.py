"""Event lookups: known causality labels and organ classes.

Both lookups are dictionaries keyed by event, one per reporting system: their size is
bounded by the event dictionary, not by the number of reports.  They are joined by
broadcast only after that bound has been checked (:func:`bounded_broadcast`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

# Largest lookup we agree to ship to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged and joined by shuffle.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def _event_key(event_col: str, integer_codes: bool):
    e = F.rtrim(F.col(event_col))
    return e.try_cast("int") if integer_codes else e


def read_labels(spark: SparkSession, root: str, system: str, drug: str = "zelmab",
                integer_codes: bool = False) -> DataFrame:
    """Labels of one drug in one system: ``event, label`` (0 unrelated, 1 related,
    2 unknown, NULL).  Korean events are integer codes; US events are terms with
    trailing blanks removed."""
    df = read_table(spark, root, "event_labels", trim_text=False)
    return (df.where((F.col("system") == system) & (F.col("drug") == drug))
            .select(_event_key("event", integer_codes).alias("event"), "label"))


def read_organ_classes(spark: SparkSession, root: str, system: str,
                       integer_codes: bool = False) -> DataFrame:
    """Organ class of each event of one system: ``event, soc1``."""
    df = read_table(spark, root, "organ_classes", trim_text=False)
    return (df.where(F.col("system") == system)
            .select(_event_key("event", integer_codes).alias("event"), "soc1"))


def event_label_lookup(spark: SparkSession, root: str, system: str = "US",
                       drug: str = "zelmab") -> DataFrame:
    """Distinct ``(event, label)`` rows of one drug and system with a conflict flag.

    ``conflict`` is true when the event carries two or more distinct labels.  Events whose
    only labels are NULL have no row.
    """
    df = read_table(spark, root, "event_labels", trim_text=False)
    rows = (df.where((F.col("system") == system) & (F.col("drug") == drug)
                     & F.col("label").isNotNull())
            .select(F.col("system"), F.rtrim("event").alias("event"), "label")
            .distinct())
    # Each (system, event) group holds only its distinct labels, three at most.
    w = Window.partitionBy("system", "event")
    return rows.select("system", "event", "label",
                       (F.count(F.lit(1)).over(w) > 1).alias("conflict"))


def organ_class_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(system, event, soc1)`` rows with the number of classes of each event.

    A NULL class counts as a value, so an event with classes 100 and NULL has two.
    """
    df = read_table(spark, root, "organ_classes", trim_text=False)
    rows = df.select("system", F.rtrim("event").alias("event"), "soc1").distinct()
    w = Window.partitionBy("system", "event")
    # Each (system, event) group holds only its distinct organ classes, a handful at most.
    return rows.select("system", "event", "soc1",
                       F.count(F.lit(1)).over(w).alias("classes"))
