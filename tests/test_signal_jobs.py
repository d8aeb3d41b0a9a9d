"""Model jobs with small grids on made-up events whose label follows one feature."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import functions as F

from pvsignals.plans import signals
from pvsignals.sources.sinks import write_signals

SMALL_GRID = [{"maxIter": 3, "maxDepth": 2, "minChildWeight": 1.0}]


def _events(spark, count):
    """Events whose label is 1 for large ``a``; every third one is of unknown causality."""
    a = F.col("id") % 20
    return spark.range(count).select(
        F.format_string("event %d", "id").alias("event"), F.lit(1).alias("soc1"), a.alias("a"), (F.col("id") % 7).alias("b"),
        F.when(F.col("id") % 3 == 0, 2).when(a >= 12, 1).otherwise(0).alias("label"))


def test_signals_cover_the_prediction_rows_and_find_the_planted_feature(spark):
    events = _events(spark, 240)
    run = signals.ModelRun(events.where("label < 2"), ["event", "soc1"], ["a", "b"])
    run.fit("gbt", SMALL_GRID)
    unknown = events.where("label = 2")
    found = run.signals("gbt", unknown, threshold=0.5)
    out = f"{tempfile.mkdtemp(prefix='signals-')}/signals"
    # a made-up earlier result of each model: only the boosted trees' is replaced
    old = spark.createDataFrame([("old", 1, "gbt", 0.1, 0), ("old", 1, "forest", 0.9, 1)],
                                "event STRING, soc1 INT, model STRING, probability DOUBLE, signal INT")
    for model in ("gbt", "forest"):
        write_signals(old, out, model)
    write_signals(found, out, "gbt")
    written = spark.read.parquet(out).collect()
    assert [row["event"] for row in written if row["model"] == "forest"] == ["old"]
    ours = {row["event"]: row for row in written if row["model"] == "gbt"}
    large = {row["event"]: row["a"] >= 12 for row in unknown.collect()}
    assert ours.keys() == large.keys()
    assert all(0 <= row["probability"] <= 1 for row in ours.values())
    assert sum(bool(ours[event]["signal"]) == large[event] for event in large) >= 0.95 * len(large)


def test_first_year_of_events_that_were_never_scored(spark):
    events = spark.createDataFrame([(1,), (2,)], "event INT")
    schema = "event INT, as_of_year INT, model STRING, signal INT"
    scored = spark.createDataFrame([(1, 2010, "gbt", 0), (1, 2011, "gbt", 1), (1, 2012, "gbt", 1)], schema)
    some = sorted(map(tuple, signals.first_years(events, scored).collect()))
    assert some == [(1, "forest", None, 0), (1, "gbt", 2011, 3), (2, "forest", None, 0), (2, "gbt", None, 0)]
    none = signals.first_years(events, spark.createDataFrame([], schema)).collect()
    assert len(none) == 4 and all(row["first_year"] is None and row["years_scored"] == 0 for row in none)


GRIDS = {"gbt": SMALL_GRID, "forest": [{"numTrees": 5, "maxDepth": 3, "seed": 111}]}


def _snapshots(spark, *years):
    """Made-up snapshots by year; the one of 2011 has a single related event."""
    found = {}
    for year in years:
        events = _events(spark, 120 + 30 * (year - 2010))
        rows = events.withColumn("label", F.when((F.lit(year) == 2011) & (F.col("label") == 1) & (F.col("event") != "event 13"), 0).otherwise(F.col("label")))
        found[year,] = rows.where("label < 2"), rows.where("label = 2").select("event", "soc1", "a", "b", "label")
    return found


def _read(spark, out):
    return {(r["as_of_year"], r["model"], r["event"]): (r["probability"], r["signal"]) for r in spark.read.parquet(f"{out}/signals").collect()}


def test_snapshots_are_trained_by_themselves_and_hopeless_ones_are_listed(spark, monkeypatch):
    both, one = (tempfile.mkdtemp(prefix="snapshots-") for _ in range(2))
    signals.snapshot_signals(_snapshots(spark, 2010, 2011, 2012), ["a", "b"], ["as_of_year"], both, GRIDS)
    found = _read(spark, both)
    assert {key[:2] for key in found} == {(year, model) for year in (2010, 2012) for model in ("gbt", "forest")}
    skipped = signals.skipped_snapshots(spark, both).collect()
    assert [row["as_of_year"] for row in skipped] == [2011] and "label" in skipped[0]["reason"]
    # kept models are taken up: a second call fits nothing
    monkeypatch.setattr(signals.models, "grid_search", None)
    monkeypatch.setattr(signals.models, "boosted_searches", None)
    signals.snapshot_signals(_snapshots(spark, 2012), ["a", "b"], ["as_of_year"], one, GRIDS)
    assert _read(spark, one) == {key: value for key, value in found.items() if key[0] == 2012}


def test_flips_between_years_that_follow_each_other(spark):
    rows = [(1, 2010, 0), (1, 2011, 1), (1, 2011, 0), (1, 2012, 0), (1, 2014, 1), (2, 2010, 1), (2, 2012, 0)]
    scored = spark.createDataFrame([(event, year, "gbt", signal) for event, year, signal in rows], "event INT, as_of_year INT, model STRING, signal INT")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in signals.signal_flips(spark.createDataFrame([(1,), (2,), (3,)], "event INT"), scored).collect()}
    none = (0, 0, 0, 0, None)
    assert found == {(1, "gbt"): (4, 2, 1, 1, 1.0), (2, "gbt"): (2, 0, 0, 0, None), (3, "gbt"): none,
                     **{(event, "forest"): none for event in (1, 2, 3)}}


def test_models_of_a_run_are_fitted_side_by_side(spark, monkeypatch):
    run = signals.ModelRun(_events(spark, 270).where("label < 2"), ["event", "soc1"], ["a", "b"])
    both, search = threading.Barrier(2, timeout=60), signals.models.grid_search
    monkeypatch.setattr(signals, "GRIDS", GRIDS)
    monkeypatch.setattr(signals.models, "grid_search", lambda *given, **named: both.wait() >= 0 and search(*given, **named))
    run.fit_all()
    assert run.fitted.keys() == {"gbt", "forest"}
