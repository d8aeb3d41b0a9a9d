"""Classifiers: feature vectors, boosted trees, random forests and grid search.

Random forests are MLlib's, and the fold models of their grid search are fitted in
parallel.  Boosted trees are second-order (:mod:`.boosting`) and all fits of a grid point
grow in the same Spark jobs.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.ml.classification import (RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, ensure_checkpoint_dir
from .boosting import BoostedTrees, BoostingSettings, fit_training_sets
from .evaluation import roc_auc

# Boosted trees: 500 rounds at learning rate 0.1, depth 10, at least 6 units of hessian
# weight per leaf, minimum gain 0.2, 0.8 of the features for each tree, seed 111.
GBT_GRID = [{"maxIter": 500, "stepSize": 0.1, "maxDepth": 10, "minChildWeight": 6.0,
             "minGain": 0.2, "columnShare": 0.8, "seed": 111}]

# Random forest: 600 trees, depth 12, at least 3 rows per leaf, Gini, bootstrap samples,
# square root of the feature count per split, seed 111.
FOREST_GRID = [{"numTrees": 600, "maxDepth": 12, "minInstancesPerNode": 3,
                "impurity": "gini", "bootstrap": True, "featureSubsetStrategy": "sqrt",
                "seed": 111}]


# Training rows per partition when fitting.
ROWS_PER_PARTITION = 50_000


def fingerprint(df: DataFrame, *tags) -> str:
    """A content hash of ``df`` (independent of row order and partitioning) and tags."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    agg = df.agg(F.count(F.lit(1)), F.bit_xor(h),
                 F.sum(F.pmod(h, F.lit(2147483647)).cast("decimal(38,0)"))).first()
    text = repr((tuple(agg), df.columns, tags))
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def feature_array(columns: list[str], fill_null: float | None = None) -> Column:
    """The named columns, in order, as an array of doubles; NULL stays NULL unless
    ``fill_null`` is given."""
    vals = [F.col(c).cast("double") for c in columns]
    if fill_null is not None:
        vals = [F.coalesce(v, F.lit(float(fill_null))) for v in vals]
    return F.array(*vals)


def with_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def forest_estimator(params: dict | None = None) -> RandomForestClassifier:
    """Random forest reading ``vec`` and ``label``.

    Rows remember their node in each tree, which gives the same trees in less time.
    """
    est = RandomForestClassifier(featuresCol="vec", labelCol="label", maxBins=64, cacheNodeIds=True)
    return est.setParams(**params) if params else est


def param_text(point: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in point.items())


def _fold_auc(model, valid: DataFrame) -> float:
    scored = score(model, valid, ["label"])
    return float(roc_auc(scored, by=()).first()["auc"])


def _result(df: DataFrame, model: str, points: list[dict], metrics: list[float]):
    """Place of the best grid point and the table of all."""
    best = max(range(len(points)), key=lambda i: (metrics[i], -i))
    rows = [(model, param_text(point), float(metric), i == best)
            for i, (point, metric) in enumerate(zip(points, metrics))]
    return best, df.sparkSession.createDataFrame(
        rows, "model STRING, params STRING, mean_cv_auc DOUBLE, best BOOLEAN")


def boosted_searches(trainings: dict[int, DataFrame], grid: list[dict], fold: str = "fold", folds: int = 5,
                     progress: str | None = None, parallelism: int = 6) -> dict[int, tuple[BoostedTrees, DataFrame]]:
    """:func:`grid_search` of boosted trees for each of several training sets.

    The fold models and the refits of all sets grow in the same Spark jobs, so many sets take
    hardly more of them than one.
    """
    parts = [df.select(F.lit(training).alias("training"), "features", "label", F.col(fold).cast("int").alias("fold"))
             for training, df in trainings.items()]
    rows = checkpointed(reduce(DataFrame.unionByName, parts))
    fits = [(training, held) for training in trainings for held in [*range(folds), -1]]
    fitted: dict[int, list[BoostedTrees]] = {training: [] for training in trainings}
    metrics: dict[int, list[float]] = {training: [] for training in trainings}

    def mean_auc(training: int, found: dict[tuple[int, int], BoostedTrees]) -> float:
        own = rows.where(F.col("training") == training)
        scored = [score(found[training, held], own.where(F.col("fold") == held), ["label", "fold"]) for held in range(folds)]
        aucs = roc_auc(reduce(DataFrame.unionByName, scored), by=("fold",)).agg(F.sum("auc")).first()[0]
        return float(aucs) / folds

    for place, point in enumerate(grid):
        models = fit_training_sets(rows, BoostingSettings(**point), fits, progress=progress and f"{progress}/{place}")
        found = dict(zip(fits, models))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for training, metric in zip(trainings, pool.map(partial(mean_auc, found=found), trainings)):
                fitted[training].append(found[training, -1])
                metrics[training].append(metric)
    searches = {}
    for training, df in trainings.items():
        best, table = _result(df, "gbt", grid, metrics[training])
        searches[training] = fitted[training][best], table
    return searches


def grid_search(df: DataFrame, model: str, grid: list[dict], fold: str = "fold",
                folds: int = 5, parallelism: int = 6, progress: str | None = None):
    """Cross-validate each grid point over the given folds, refit the best on all rows.

    ``df`` has ``features`` (array), ``label`` (0/1) and ``fold`` in ``0..folds-1``.
    Every fold model of every point is fitted concurrently (``parallelism`` at a
    time); each fold is scored by the exact ROC AUC of the model trained on the other
    folds.  With a single grid point the refit on all rows runs alongside the fold fits.
    Boosted trees keep their rounds under ``progress``, if given, and continue from there;
    the folder must belong to these rows and this grid.
    Returns ``(best_model, table)`` where the table has ``model, params, mean_cv_auc,
    best``.
    """
    if model == "gbt":
        return boosted_searches({0: df}, [dict(p) for p in grid], fold, folds, progress)[0]
    if model != "forest":
        raise ValueError(f"unknown model {model!r}")
    data = with_vector(df.withColumn("label", F.col("label").cast("double"))
                       .withColumn(fold, F.col(fold).cast("int")))
    # The training rows are one per event, bounded by the event dictionary.  Few
    # partitions keep each of the many small jobs of a boosting run to few tasks;
    # larger inputs get one partition per ROWS_PER_PARTITION rows.
    n = data.count()
    data = data.repartition(max(1, math.ceil(n / ROWS_PER_PARTITION))).persist()
    data.count()
    ensure_checkpoint_dir(df.sparkSession)
    points = [dict(p) for p in grid]
    tasks = [(i, f) for i in range(len(points)) for f in range(folds)]

    def fit_fold(task):
        i, f = task
        fitted = forest_estimator(points[i]).fit(data.where(F.col(fold) != f))
        return task, _fold_auc(fitted, data.where(F.col(fold) == f))

    def refit(i):
        return forest_estimator(points[i]).fit(data)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        early = pool.submit(refit, 0) if len(points) == 1 else None
        aucs = dict(pool.map(fit_fold, tasks))
        metrics = [sum(aucs[(i, f)] for f in range(folds)) / folds
                   for i in range(len(points))]
        best_i, table = _result(df, model, points, metrics)
        best = early.result() if early is not None else refit(best_i)
    data.unpersist()
    return best, table


def save_model(model, spark: SparkSession, path: str) -> None:
    """Keep a fitted model for :func:`load_model`."""
    if isinstance(model, BoostedTrees):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def load_model(model: str, spark: SparkSession, path: str):
    """A fitted ``gbt`` or ``forest`` model saved with :func:`save_model`."""
    return BoostedTrees.load(spark, path) if model == "gbt" else RandomForestClassificationModel.load(path)


def score(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``probability``, the class-1 probability of each row."""
    if isinstance(model, BoostedTrees):
        return df.select(*keep, model.probability(F.col("features")).alias("probability"))
    out = model.transform(with_vector(df))
    return out.select(*keep, vector_to_array("probability").getItem(1).alias("probability"))
