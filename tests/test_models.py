"""Model fitting laws on planted data: small models keep the tests quick."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pvsignals.operators import evaluation, models, sampling

SMALL = {"gbt": [{"maxIter": 10, "maxDepth": 3, "stepSize": 0.3, "seed": 111}],
         "forest": [{"numTrees": 20, "maxDepth": 4, "seed": 111}]}


def _planted(spark, n=300, shuffled=False, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        signal = rng.gauss(2.0 * label, 0.7)
        feats = [signal, rng.random(), rng.random()]
        rows.append((f"e{i}", label, feats))
    if shuffled:
        labels = [r[1] for r in rows]
        rng.shuffle(labels)
        rows = [(e, lab, f) for (e, _, f), lab in zip(rows, labels)]
    return spark.createDataFrame(rows, "event STRING, label INT, features ARRAY<DOUBLE>")


@pytest.mark.parametrize("model", ["gbt", "forest"])
def test_planted_signal_is_found(spark, model):
    df = sampling.holdout_split(_planted(spark), ["event", "label"], 0.25, 200)
    train = sampling.stratified_folds(df.where("part = 'train'"), ["event"], "label", 5)
    best, table = models.grid_search(train, model, SMALL[model], folds=5)
    row = table.first()
    assert row["best"] and 0.8 < row["mean_cv_auc"] <= 1.0
    scored = models.score(best, df.where("part = 'test'"), ["event", "label"])
    probs = [r["probability"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    auc = evaluation.roc_auc(scored.withColumn("model", F.lit(model))).first()["auc"]
    assert auc > 0.8


def test_unrelated_labels_score_near_half(spark):
    df = sampling.stratified_folds(_planted(spark, 400, shuffled=True), ["event"], "label", 5)
    _, table = models.grid_search(df, "forest", SMALL["forest"], folds=5)
    assert abs(table.first()["mean_cv_auc"] - 0.5) < 0.12


def test_fingerprint_ignores_order(spark):
    df = _planted(spark, 50)
    assert models.fingerprint(df, "x") == models.fingerprint(df.repartition(4).orderBy("event"), "x")
    assert models.fingerprint(df, "x") != models.fingerprint(df.where("event <> 'e0'"), "x")
    assert models.fingerprint(df, "x") != models.fingerprint(df, "y")


def test_boosted_tree_nodes_keep_their_rules(spark):
    """Leaves hold 6 units of hessian weight, last splits gain 0.2, and hessians add up."""
    df = sampling.stratified_folds(_planted(spark, 400), ["event"], "label", 5)
    best, _ = models.grid_search(df, "gbt", [{"maxIter": 8, "maxDepth": 4, "seed": 111}], folds=5)
    nodes = {(r["tree"], r["node"]): r for r in best.nodes(spark, ["x", "y", "z"]).collect()}
    for (tree, _), node in nodes.items():
        if node["feature"] is None:
            assert node["hessian"] >= 6 - 1e-9
            continue
        children = [nodes[tree, node["left"]], nodes[tree, node["right"]]]
        assert abs(sum(c["hessian"] for c in children) - node["hessian"]) < 1e-6
        if all(c["feature"] is None for c in children):
            assert node["gain"] >= 0.2
    row = df.select("features", best.probability(F.col("features")).alias("p")).first()
    total = 0.0
    for tree in range(8):
        node = nodes[tree, 0]
        while node["feature"] is not None:
            value = row["features"]["xyz".index(node["feature"])]
            node = nodes[tree, node["left"] if value < node["threshold"] else node["right"]]
        total += node["value"]
    assert abs(1 / (1 + math.exp(-total)) - row["p"]) < 1e-9


def test_saved_boosted_trees_score_alike(spark, tmp_path):
    df = sampling.stratified_folds(_planted(spark, 200), ["event"], "label", 5)
    best, _ = models.grid_search(df, "gbt", [{"maxIter": 3, "maxDepth": 3}], folds=5)
    models.save_model(best, spark, str(tmp_path))
    again = models.load_model("gbt", spark, str(tmp_path))
    rows = df.select(best.probability(F.col("features")).alias("p"), again.probability(F.col("features")).alias("q")).collect()
    assert all(r["p"] == r["q"] for r in rows)


def test_small_python_stages_do_not_wait_for_tcp(spark):
    assert spark.sparkContext.getConf().get("spark.python.unix.domain.socket.enabled") == "true"
