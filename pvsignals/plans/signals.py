"""Signal detection: train classifiers on labelled events and flag unknown events.

Procedure, for one training dataset (one row per labelled event) and the matching
prediction dataset (events of unknown causality):

    features (a, b, c, d, soc1, covariates; NULL as 0) -> hold out a quarter (seed 200)
    -> SMOTE the training part (k = 5, seed 0) -> five label-stratified folds
    -> per model: cross-validated grid search, refit of the best point on all folds
    -> exact test AUC, ROC curve, Youden-optimal threshold
    -> class-1 probability of every prediction row and a 0/1 signal

Oversampling happens before the folds are cut, so synthetic rows derived from one event
can land in several folds: the cross-validated AUC is optimistic, and
:func:`generalisation_gap` reports it beside the clean test AUC.

Every job takes ``(spark, root)``; signals, per-year results and metrics have one table
each in the shared work folder, in which a run replaces its own partitions.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluation, models, sampling
from ..operators.assemble import split_by_label
from ..operators.covariates import KR_COVARIATES, US_COVARIATES, covariate_names
from ..session import checkpointed, ensure_checkpoint_dir, new_run_dir, shared_dir
from ..sources.sinks import list_partition_values, path_exists, write_dataset, write_signals
from . import kr, us

log = logging.getLogger(__name__)

US_FEATURES = ["a", "b", "c", "d", "soc1", *covariate_names(US_COVARIATES)]
KR_FEATURES = ["a", "b", "c", "d", "soc1", *covariate_names(KR_COVARIATES)]
MODELS = ("gbt", "forest")
GRIDS = {"gbt": models.GBT_GRID, "forest": models.FOREST_GRID}
TEST_SHARE = 0.25
SPLIT_SEED = 200
SMOTE_SEED = 0
SMOTE_K = 5
FOLDS = 5
SIGNAL_COLUMNS = ["event", "soc1", "model", "probability", "signal"]


# ---------------------------------------------------------------- the procedure

def feature_rows(dataset: DataFrame, keys: list[str], feature_cols: list[str]) -> DataFrame:
    """``keys, label, features``: the features as doubles in the given order, NULL as 0
    (a missing organ class becomes class 0)."""
    return dataset.select(*keys, F.col("label").cast("int").alias("label"),
                          models.feature_array(feature_cols, 0.0).alias("features"))


def split_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    return sampling.holdout_split(rows, [*keys, "label"], TEST_SHARE, SPLIT_SEED)


def balance(train: DataFrame, keys: list[str], neighbours=None) -> DataFrame:
    return sampling.smote(train, keys, "features", "label", SMOTE_K, SMOTE_SEED, neighbours)


def fold_rows(balanced: DataFrame, keys: list[str]) -> DataFrame:
    return sampling.stratified_folds(balanced, [*keys, "synthetic", "draw"], "label", FOLDS)


class ModelRun:
    """The prepared parts of one training dataset: split, oversampled folds.

    ``training`` is read several times, so it should be a written table or a checkpoint.
    """

    def __init__(self, training: DataFrame, keys: list[str], feature_cols: list[str]):
        self.keys = keys
        self.feature_cols = feature_cols
        self.split = checkpointed(split_rows(feature_rows(training, keys, feature_cols), keys))
        self.train = self.split.where(F.col("part") == "train").drop("part")
        self.test = self.split.where(F.col("part") == "test").drop("part")
        self._balanced = None
        self._folds = None
        self.fitted = {}
        self.evaluated = {}

    @property
    def balanced(self) -> DataFrame:
        """The training part with synthetic minority rows (computed once)."""
        if self._balanced is None:
            self._balanced = checkpointed(balance(self.train, self.keys))
        return self._balanced

    @property
    def folds(self) -> DataFrame:
        """The oversampled training rows with their fold (computed once)."""
        if self._folds is None:
            self._folds = checkpointed(fold_rows(self.balanced, self.keys))
        return self._folds

    def kept_in(self, model: str, grid: list[dict]) -> str:
        """Folder of this search's best model and its table, named by a hash of the folds and the grid."""
        spark = self.folds.sparkSession
        ensure_checkpoint_dir(spark)
        key = models.fingerprint(self.folds, model, [models.param_text(p) for p in grid])
        return f"{shared_dir(spark)}/pvsignals/models/{key}"

    def load(self, model: str, where: str) -> bool:
        """Take over a search that an earlier run has kept; False if there is none."""
        spark = self.folds.sparkSession
        if path_exists(spark, f"{where}/table/_SUCCESS"):
            self.fitted[model] = models.load_model(model, spark, f"{where}/{model}"), spark.read.parquet(f"{where}/table")
        return model in self.fitted

    def keep(self, model: str, where: str, best, table: DataFrame) -> None:
        """Keep a finished search for this run and later ones on the same data."""
        spark = self.folds.sparkSession
        models.save_model(best, spark, f"{where}/{model}")
        table.write.mode("overwrite").parquet(f"{where}/table")
        self.fitted[model] = best, spark.read.parquet(f"{where}/table")

    def fit(self, model: str, grid=None):
        """Grid search of one model; the refitted best model and its table are kept in
        the shared folder and reused by later runs on the same data."""
        if model not in self.fitted:
            grid = grid or GRIDS[model]
            where = self.kept_in(model, grid)
            if not self.load(model, where):
                best, table = models.grid_search(self.folds, model, grid, folds=FOLDS, progress=f"{where}/progress")
                self.keep(model, where, best, table)
        return self.fitted[model]

    def fit_all(self) -> None:
        """Fit all models side by side; the small jobs of boosted trees leave room for a forest's."""
        self.folds.count()
        with ThreadPoolExecutor(len(MODELS)) as pool:
            list(pool.map(self.fit, MODELS))

    def test_scores(self, model: str) -> DataFrame:
        best, _ = self.fit(model)
        return (models.score(best, self.test, [*self.keys, "label"])
                .withColumn("model", F.lit(model)))

    def evaluate(self, model: str) -> dict:
        """CV table, test AUC, ROC curve and optimal threshold of one model."""
        if model not in self.evaluated:
            _, table = self.fit(model)
            scores = checkpointed(self.test_scores(model))
            curve = checkpointed(evaluation.roc_curve(scores, counts=True))
            self.evaluated[model] = {
                "grid": table, "auc": evaluation.roc_auc(scores), "curve": curve,
                "threshold": evaluation.optimal_threshold(curve)}
        return self.evaluated[model]

    def threshold(self, model: str) -> float:
        """The model's Youden-optimal threshold on the test part (one number)."""
        return float(self.evaluate(model)["threshold"].first()["threshold"])

    def signals(self, model: str, prediction: DataFrame, event: str = "event",
                threshold: float | None = None) -> DataFrame:
        """``event, soc1, model, probability, signal`` for every prediction row."""
        best, _ = self.fit(model)
        rows = feature_rows(prediction, [event, "soc1"], self.feature_cols)
        scored = models.score(best, rows, [event, "soc1"])
        if threshold is None:
            threshold = self.threshold(model)
        sig = evaluation.flag("probability", threshold)
        return scored.select(event, "soc1", F.lit(model).alias("model"),
                             F.col("probability").cast("double"), sig.alias("signal"))

    def report(self, model: str) -> DataFrame:
        """``model, cv_auc, test_auc, gap`` of one model."""
        ev = self.evaluate(model)
        cv = ev["grid"].where("best").select("model", F.col("mean_cv_auc").alias("cv_auc"))
        test = ev["auc"].select("model", F.col("auc").alias("test_auc"))
        return cv.join(test, "model").select(
            "model", "cv_auc", "test_auc", (F.col("cv_auc") - F.col("test_auc")).alias("gap"))


def fit_boosted_together(runs: list[ModelRun], grid=None) -> None:
    """Grid search of boosted trees for several training sets, all grown in the same Spark jobs.

    Each set gets the model it would get alone.  Searches kept by earlier runs are reused.
    """
    grid = grid or GRIDS["gbt"]
    places = [run.kept_in("gbt", grid) for run in runs]
    open_runs = {k: run for k, run in enumerate(runs) if not run.load("gbt", places[k])}
    if open_runs:
        key = hashlib.sha1(" ".join(places[k] for k in open_runs).encode()).hexdigest()[:20]
        progress = f"{shared_dir(runs[0].folds.sparkSession)}/pvsignals/models/together/{key}"
        found = models.boosted_searches({k: run.folds for k, run in open_runs.items()}, grid, folds=FOLDS, progress=progress)
        for k, run in open_runs.items():
            run.keep("gbt", places[k], *found[k])


def us_run(spark: SparkSession, root: str) -> tuple[ModelRun, DataFrame]:
    """The US training rows prepared for models, and the prediction rows.

    Both are cut from one checkpoint, so the report pipeline runs once for them.
    """
    training, prediction = split_by_label(checkpointed(us.assembled(spark, root)))
    return ModelRun(training, ["event", "soc1"], US_FEATURES), prediction


def kr_run(spark: SparkSession, root: str, year: int = kr.LAST_YEAR):
    """The same for the Korean snapshot of ``year``."""
    rows = kr.assembled_snapshots(spark, root, kr.FIRST_YEAR, year, only_year=year)
    training, prediction = split_by_label(checkpointed(rows.withColumnRenamed(kr.EVENT, "event")))
    return ModelRun(training, ["event", "soc1"], KR_FEATURES), prediction


def _metrics_rows(run: ModelRun, model: str, extra: dict) -> DataFrame:
    return run.report(model).select(*[F.lit(v).alias(k) for k, v in extra.items()], "*")


def _log_report(report: DataFrame, what: str) -> None:
    for r in report.collect():
        log.info("%s %s: cross-validated AUC %.4f, test AUC %.4f, gap %.4f",
                 what, r["model"], r["cv_auc"], r["test_auc"], r["gap"])


# ---------------------------------------------------------------- jobs (US dataset)

def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Each row of the US training dataset with its part, train or test (a quarter)."""
    run, _ = us_run(spark, root)
    return run.split.select("event", "label", "soc1", "part")


def smote_balance(spark: SparkSession, root: str) -> DataFrame:
    """The training part with synthetic minority rows added until the labels are equal."""
    run, _ = us_run(spark, root)
    return run.balanced.select("event", "label", "synthetic", "features")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label of the training part before and after oversampling."""
    run, _ = us_run(spark, root)
    return sampling.class_balance(run.train, run.balanced)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """The oversampled training rows with their fold, 0-4, balanced within each label."""
    run, _ = us_run(spark, root)
    return run.folds.select("event", "label", "synthetic", "fold")


def gbt_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean five-fold AUC of each boosted-tree grid point; the best is refit and kept."""
    run, _ = us_run(spark, root)
    return run.fit("gbt")[1]


def us_boosted_tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The refitted boosted trees as a table of nodes, from which any probability follows."""
    run, _ = us_run(spark, root)
    return run.fit("gbt")[0].nodes(spark, US_FEATURES)


def forest_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean five-fold AUC of each random-forest grid point; the best is refit and kept."""
    run, _ = us_run(spark, root)
    return run.fit("forest")[1]


def _both(run: ModelRun, part: str) -> DataFrame:
    run.fit_all()
    frames = [run.evaluate(m)[part] for m in MODELS]
    return frames[0].unionByName(frames[1])


def test_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact test-set ROC AUC of each refitted model."""
    run, _ = us_run(spark, root)
    return _both(run, "auc").select("model", "auc", "rows")


def generalisation_gap(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated AUC beside test AUC per model, and their difference."""
    run, _ = us_run(spark, root)
    run.fit_all()
    return run.report("gbt").unionByName(run.report("forest"))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False- and true-positive rate of each model at every distinct test score."""
    run, _ = us_run(spark, root)
    return _both(run, "curve").select("model", "threshold", "fpr", "tpr")


def optimal_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model the test-set threshold with the largest tpr - fpr (ties: highest)."""
    run, _ = us_run(spark, root)
    return _both(run, "threshold").select("model", "threshold", "j")


def model_feature_matrix(spark: SparkSession, root: str,
                         dataset: str = "us_training_set") -> DataFrame:
    """``event, as_of_year, label, features`` of one dataset, features chosen by name.

    ``dataset`` is ``us_training_set``, ``us_prediction_set``, ``kr_training_snapshots``
    or ``kr_prediction_snapshots``.  Korean event codes become four-digit text.
    """
    if dataset.startswith("us_"):
        training, prediction = us.datasets(spark, root)
        df = training if dataset == "us_training_set" else prediction
        event, year, cols = F.col("event"), F.lit(None).cast("int"), US_FEATURES
    else:
        training, prediction = kr.snapshot_datasets(spark, root)
        df = training if dataset == "kr_training_snapshots" else prediction
        code = F.col(kr.EVENT).cast("string")
        event = F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)
        year, cols = F.col("as_of_year").cast("int"), KR_FEATURES
    return df.select(event.alias("event"), year.alias("as_of_year"),
                     F.col("label").cast("int").alias("label"),
                     models.feature_array(cols).alias("features"))


def flag_rows(scored: DataFrame, threshold: float = 0.5, keys=("event", "soc1")) -> DataFrame:
    """``keys, probability, signal`` of scored rows: signal 1 when the class-1
    probability reaches ``threshold``, 0 below it, NULL when the probability is NULL."""
    p = F.col("probability").cast("double")
    return scored.select(*keys, p.alias("probability"),
                         evaluation.flag(p, threshold).alias("signal"))


def us_signals(spark: SparkSession, root: str, model: str, out_dir: str | None = None,
               threshold: float | None = None) -> DataFrame:
    """Signals of one model on the US prediction set, written to the signals table
    (replacing only this model's partition) with its AUC report; returns the signals.

    By default all models share one table in the shared folder.
    """
    return publish_us_signals(*us_run(spark, root), model, out_dir, threshold)


def publish_us_signals(run: ModelRun, prediction: DataFrame, model: str, out_dir: str | None = None,
                       threshold: float | None = None) -> DataFrame:
    """:func:`us_signals` of a prepared run."""
    spark = prediction.sparkSession
    signals = run.signals(model, prediction, threshold=threshold)
    out = out_dir or f"{shared_dir(spark)}/pvsignals/us_signals"
    write_signals(signals, f"{out}/signals", model)
    report = run.report(model)
    write_dataset(report, f"{out}/metrics", ("model",))
    _log_report(report, "US")
    return spark.read.parquet(f"{out}/signals").where(F.col("model") == model).select(
        *SIGNAL_COLUMNS)


def us_signals_gbt(spark: SparkSession, root: str) -> DataFrame:
    """From raw US reports: boosted-tree signals for every unknown reaction term."""
    return us_signals(spark, root, "gbt")


def us_signals_forest(spark: SparkSession, root: str) -> DataFrame:
    """From raw US reports: random-forest signals for every unknown reaction term."""
    return us_signals(spark, root, "forest")


def signals_export(spark: SparkSession, root: str) -> DataFrame:
    """Write boosted-tree, then forest, then boosted-tree signals again to one table and
    read it back: each write replaces only its own model's rows."""
    out = new_run_dir(spark, "signals_export")
    run, prediction = us_run(spark, root)
    run.fit_all()
    for model in ("gbt", "forest", "gbt"):
        write_signals(run.signals(model, prediction), f"{out}/signals", model)
    return spark.read.parquet(f"{out}/signals").select(*SIGNAL_COLUMNS)


# ---------------------------------------------------------------- jobs (Korean snapshots)

def kr_signals(spark: SparkSession, root: str, year: int = kr.LAST_YEAR,
               out_dir: str | None = None) -> DataFrame:
    """Both classifiers on snapshot ``year``: signals of its unknown events, written
    partitioned by model with the AUC report."""
    run, prediction = kr_run(spark, root, year)
    run.fit_all()
    out = out_dir or f"{shared_dir(spark)}/pvsignals/kr_signals"
    for model in MODELS:
        write_signals(run.signals(model, prediction), f"{out}/signals", model)
        report = run.report(model)
        write_dataset(report, f"{out}/metrics", ("model",))
        _log_report(report, f"KR {year}")
    return (spark.read.parquet(f"{out}/signals")
            .select(F.col("event").alias(kr.EVENT), "soc1", "model", "probability", "signal"))


def _snapshot_frames(spark: SparkSession, root: str, first: int, last: int):
    """Training and prediction snapshots written once and read back (small tables)."""
    paths = kr.write_snapshot_datasets(spark, root, new_run_dir(spark, "kr_snapshots"), first, last)
    return (kr.read_snapshot_dataset(spark, paths["training"]),
            kr.read_snapshot_dataset(spark, paths["prediction"]))


def trainable(split: DataFrame) -> str | None:
    """Why a split dataset cannot train and be thresholded, or None when it can."""
    counts = {(r["part"], r["label"]): r["count"]
              for r in split.groupBy("part", "label").count().collect()}
    for part in ("train", "test"):
        for label in (0, 1):
            if counts.get((part, label), 0) == 0:
                return f"no label-{label} rows in the {part} part"
    if min(counts[("train", 0)], counts[("train", 1)]) <= SMOTE_K:
        return f"minority label has {SMOTE_K} or fewer training rows"
    return None


#: Snapshots that are prepared, and whose forests are fitted, at the same time.
CONCURRENT_SNAPSHOTS = 4
CONCURRENT_FORESTS = 2


def snapshot_signals(snapshots: dict[tuple, tuple[DataFrame, DataFrame]], features: list[str], columns: list[str], out: str,
                     grids: dict[str, list[dict]] | None = None) -> None:
    """Signals of both models for each snapshot, as tables under ``out``.

    ``snapshots`` maps the values of ``columns`` to the snapshot's training and prediction
    rows.  Each snapshot has the whole procedure to itself: split, oversampling, folds, grid
    search, refit and threshold.  The boosted trees of all snapshots grow in the same Spark
    jobs while the forests are fitted beside them.  ``out/signals`` has a partition for each
    snapshot and model; snapshots that can't be trained are listed in ``out/skipped`` with the
    reason.  A stopped call goes on where it was: finished snapshots are left out by the caller,
    kept forests and kept rounds of the boosted trees are taken up.
    """
    grids = grids or GRIDS

    def folder(key: tuple, kind: str) -> str:
        return "/".join([out, kind, *(f"{column}={value}" for column, value in zip(columns, key))])

    def prepared(key: tuple) -> ModelRun | None:
        run = ModelRun(snapshots[key][0], ["event", "soc1"], features)
        reason = trainable(run.split)
        if reason is None:
            run.kept_in("gbt", grids["gbt"])
            return run
        log.warning("snapshot %s skipped: %s", key, reason)
        run.split.sparkSession.createDataFrame([(reason,)], "reason STRING").coalesce(1).write.mode("overwrite").parquet(folder(key, "skipped"))
        return None

    def publish(key: tuple) -> None:
        run, prediction = runs[key], checkpointed(snapshots[key][1])
        for model in MODELS:
            write_signals(run.signals(model, prediction), folder(key, "signals"), model)
            _log_report(run.report(model), f"snapshot {key}")

    with ThreadPoolExecutor(CONCURRENT_SNAPSHOTS) as pool, ThreadPoolExecutor(CONCURRENT_FORESTS) as forests:
        runs = {key: run for key, run in zip(snapshots, pool.map(prepared, snapshots)) if run}
        fitted = [forests.submit(run.fit, "forest", grids["forest"]) for run in runs.values()]
        if runs:
            fit_boosted_together(list(runs.values()), grids["gbt"])
        for forest in fitted:
            forest.result()
        list(pool.map(publish, runs))


def yearly_signals(spark: SparkSession, root: str, out_dir: str | None = None, first: int = kr.FIRST_YEAR,
                   last: int = kr.LAST_YEAR, grids: dict[str, list[dict]] | None = None) -> tuple[DataFrame, DataFrame]:
    """All unknown events of the Korean snapshots ``first..last``, and their signals by ``as_of_year`` and ``model``.

    The signals are kept under ``out_dir`` (by default a folder named by a hash of the
    snapshots), where a later call finds the finished snapshots and only works on the others.
    """
    training, prediction = (df.withColumnRenamed(kr.EVENT, "event") for df in _snapshot_frames(spark, root, first, last))
    key = models.fingerprint(training.unionByName(prediction), "yearly_signals", repr(grids))
    out = out_dir or f"{shared_dir(spark)}/pvsignals/yearly_signals/{key}"
    # the last model's signals are written last
    ends = {"signals": f"/model={MODELS[-1]}", "skipped": ""}
    done = {int(year) for kind, end in ends.items() for year in list_partition_values(spark, f"{out}/{kind}", "as_of_year")
            if path_exists(spark, f"{out}/{kind}/as_of_year={year}{end}/_SUCCESS")}
    pending = {(year,): tuple(df.where(F.col("as_of_year") == year).drop("as_of_year") for df in (training, prediction))
               for year in range(first, last + 1) if year not in done}
    snapshot_signals(pending, KR_FEATURES, ["as_of_year"], out, grids)
    signals = (spark.read.parquet(f"{out}/signals") if path_exists(spark, f"{out}/signals")
               else spark.createDataFrame([], "event INT, as_of_year INT, model STRING, signal INT"))
    return prediction.select("event").distinct(), signals


def first_signal_year(spark: SparkSession, root: str, out_dir: str | None = None, first: int = kr.FIRST_YEAR,
                      last: int = kr.LAST_YEAR, grids: dict[str, list[dict]] | None = None) -> DataFrame:
    """Earliest snapshot in which each unknown Korean event is flagged, per model.

    An event that only occurs in snapshots that could not be trained has ``years_scored`` 0.
    See :func:`yearly_signals` for what is kept and how a stopped run goes on.
    """
    return first_years(*yearly_signals(spark, root, out_dir, first, last, grids))


def kr_signal_stability(spark: SparkSession, root: str, out_dir: str | None = None,
                        grids: dict[str, list[dict]] | None = None) -> DataFrame:
    """How often each unknown Korean event's signal flips between consecutive yearly snapshots, per model."""
    return signal_flips(*yearly_signals(spark, root, out_dir, grids=grids))


def signal_flips(events: DataFrame, per_year: DataFrame) -> DataFrame:
    """Signals gained and lost between years that follow each other, for every event and model.

    An event counts as flagged in a year if any of its rows is; years that did not score it
    make no pair.
    """
    yearly = per_year.groupBy("event", "model", "as_of_year").agg(F.max("signal").alias("signal"))
    by_event = Window.partitionBy("event", "model").orderBy("as_of_year")
    change = F.when(F.lag("as_of_year").over(by_event) == F.col("as_of_year") - 1, F.col("signal") - F.lag("signal").over(by_event))
    counted = yearly.withColumn("change", change).groupBy("event", "model").agg(
        F.count("*").alias("years_scored"), F.count("change").alias("pairs"),
        F.count_if(F.col("change") == 1).alias("gained"), F.count_if(F.col("change") == -1).alias("lost"))
    counts = [F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in ("years_scored", "pairs", "gained", "lost")]
    return (_events_by_model(events).join(counted, ["event", "model"], "left")
            .select(F.col("event").cast("int").alias(kr.EVENT), "model", *counts)
            .withColumn("flip_rate", F.try_divide(F.col("gained") + F.col("lost"), F.col("pairs"))))


def _events_by_model(events: DataFrame) -> DataFrame:
    return events.select("event", F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))


def first_years(events: DataFrame, per_year: DataFrame) -> DataFrame:
    """``first_year`` and ``years_scored`` of every event and model from per-year signals."""
    flagged = evaluation.first_flagged(per_year, ["event", "model"])
    return _events_by_model(events).join(flagged, ["event", "model"], "left").select(
        F.col("event").cast("int").alias(kr.EVENT), "model", "first_year",
        F.coalesce("years_scored", F.lit(0)).alias("years_scored"))


def skipped_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """``as_of_year, reason`` of the snapshots :func:`first_signal_year` skipped."""
    if not path_exists(spark, f"{out_dir}/skipped"):
        return spark.createDataFrame([], "as_of_year INT, reason STRING")
    return spark.read.parquet(f"{out_dir}/skipped").select("as_of_year", "reason")
