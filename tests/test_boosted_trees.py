"""Boosted trees, their explanations and border oversampling on small rows made up for the tests."""

import pickle
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest

from riskroll.operators import boosting, explain, models
from riskroll.operators.boosting import TreeParams
from riskroll.operators.models import ScoringModel


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(1500, 3))
    X[::50, 2] = np.nan
    y = ((X[:, 0] > 0) ^ (X[:, 1] > 0.5)).astype(int)
    y[::20] = 1 - y[::20]
    return pd.DataFrame(X, columns=["a", "b", "c"]).assign(k=range(1500), TARGET=y)


@pytest.fixture(scope="module")
def model(spark, rows):
    return models.fit_scoring_model(spark.createDataFrame(rows), ["a", "b", "c"], TreeParams(n_estimators=8, num_leaves=7))


def test_trees_learn_an_interaction_within_their_leaf_limit(spark, rows, model):
    scored = model.transform(spark.createDataFrame(rows)).toPandas()
    assert ((scored.probability > 0.5) == (scored.TARGET == 1)).mean() > 0.9
    leaves = [int((t.left < 0).sum()) for t in model.forest.trees]
    assert len(leaves) == 8 and 2 <= min(leaves) and max(leaves) <= 7

@pytest.mark.parametrize("leaves, depth", [(12, -1), (12, 3), (40, 9)])
def test_a_tree_splits_its_best_leaf_first(spark, leaves, depth):
    rng = np.random.default_rng(leaves + depth)
    X = rng.integers(0, 25, (3000, 3)).astype(float)
    y = (rng.random(3000) < 1 / (1 + np.exp(4 - X[:, 0] * X[:, 1] / 60 - (X[:, 2] > 20)))).astype(int)
    edges = [np.arange(24.0)] * 3
    rows = spark.createDataFrame(pd.DataFrame(X, columns=["a", "b", "c"]).assign(_set=0, _y=y))
    forest, = boosting.grow_forests(rows, ["a", "b", "c"], {0: edges}, [(0, TreeParams(n_estimators=1, num_leaves=leaves, max_depth=depth))])
    tree, p = forest.trees[0], 1 / (1 + np.exp(-forest.base))
    gradient, hessian = np.rint((p - y) * boosting.UNIT) / boosting.UNIT, np.rint(np.full(3000, p * (1 - p)) * boosting.UNIT) / boosting.UNIT

    def best(part):
        found = (0.0, None)
        for f in range(3):
            for cut in edges[f]:
                low, high = part[X[part, f] <= cut], part[X[part, f] > cut]
                if min(len(low), len(high)) >= boosting.LEAST_ROWS:
                    gain = sum(gradient[s].sum() ** 2 / hessian[s].sum() * sign for s, sign in ((low, 1), (high, 1), (part, -1)))
                    found = max(found, (gain, (low, high)), key=lambda x: x[0])
        return found

    parts = [(np.arange(3000), 0, *best(np.arange(3000)))]
    while len(parts) < leaves:
        k = max(range(len(parts)), key=lambda i: parts[i][2] if not 0 < depth <= parts[i][1] else 0)
        _, level, gain, sides = parts[k]
        if gain <= 1e-9 or 0 < depth <= level:
            break
        parts[k:k + 1] = [(side, level + 1, *best(side)) for side in sides]
    assert int((tree.left < 0).sum()) == len(parts) and tree.depth() == max(level for _, level, _, _ in parts)
    for part, *_ in parts:
        assert np.allclose(tree.predict(X[part]), -gradient[part].sum() / hessian[part].sum())


def _deep_fit(spark, monkeypatch, group, node_rows):
    """Three deep trees on made-up rows, and the number of Spark jobs that growing them took."""
    X = np.random.default_rng(9).normal(size=(4000, 3))
    y = (np.sin(4 * X[:, 0]) + X[:, 1] * X[:, 2] > 0.5).astype(int)
    df = spark.createDataFrame(pd.DataFrame(X, columns=["a", "b", "c"]).assign(_set=0, _y=y))
    monkeypatch.setattr(boosting, "NODE_ROWS", node_rows)
    spark.sparkContext.setJobGroup(group, group)
    settings = TreeParams(n_estimators=3, num_leaves=40, max_depth=12, subsample=0.9)
    forest, = boosting.grow_forests(df, ["a", "b", "c"], {0: [np.linspace(-2, 2, 31)] * 3}, [(0, settings)])
    return forest, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_small_nodes_are_finished_in_one_pass_and_give_the_same_trees(spark, monkeypatch):
    at_once, few = _deep_fit(spark, monkeypatch, "at once", 50_000)
    by_level, many = _deep_fit(spark, monkeypatch, "by level", 0)
    mixed, _ = _deep_fit(spark, monkeypatch, "mixed", 700)
    assert few <= 3 + 2 < many  # one for each tree, besides counting rows
    assert pickle.dumps(at_once) == pickle.dumps(by_level) == pickle.dumps(mixed)


def test_trees_over_few_rows_take_no_spark_job_each(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame(pd.DataFrame({"_set": np.arange(900) % 2, "_y": rng.integers(0, 2, 900), "a": rng.normal(size=900)}))
    spark.sparkContext.setJobGroup("few rows", "few rows")
    plans = [(0, TreeParams(n_estimators=12)), (1, TreeParams(n_estimators=7)), (1, TreeParams(n_estimators=0))]
    forests = boosting.grow_forests(df, ["a"], {s: [np.linspace(-2, 2, 31)] for s in (0, 1)}, plans)
    assert [len(f.trees) for f in forests] == [12, 7, 0]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few rows")) < 7


def test_a_fit_does_not_depend_on_partitioning_nor_on_models_beside_it(spark, rows):
    df = spark.createDataFrame(rows)
    settings = TreeParams(n_estimators=4, subsample=0.6, class_weight="balanced", reg_alpha=0.5, reg_lambda=0.5)
    alone = models.fit_scoring_model(df.repartition(7), ["a", "b", "c"], settings)
    _, beside = models.fit_scoring_models([df.where("k < 700"), df.repartition(2)], ["a", "b", "c"], [(0, TreeParams(n_estimators=2)), (1, settings)])
    X = np.random.default_rng(5).normal(size=(200, 3))
    assert (alone.forest.probability(X) == beside.forest.probability(X)).all()


def test_a_saved_model_scores_as_before(spark, rows, model, tmp_path):
    model.save(str(tmp_path / "model"))
    back = ScoringModel.load(spark, str(tmp_path / "model"))
    df = spark.createDataFrame(rows)
    assert back.features == model.features and back.threshold == model.threshold
    assert back.transform(df).toPandas().equals(model.transform(df).toPandas())


def _expected(tree, x, known, node=0):
    """Mean value of the tree where only the features in `known` are given."""
    if tree.left[node] < 0:
        return tree.value[node]
    left, right = tree.left[node], tree.right[node]
    if tree.feature[node] in known:
        return _expected(tree, x, known, left if x[tree.feature[node]] <= tree.threshold[node] else right)
    return sum(tree.cover[c] * _expected(tree, x, known, c) for c in (left, right)) / tree.cover[node]


def test_contributions_match_all_feature_subsets_and_add_up(model):
    X = np.random.default_rng(6).normal(size=(20, 3))
    phi, base = explain.contributions(model.forest, X)
    p = model.forest.probability(X)
    assert np.allclose(phi.sum(axis=1) + base, np.log(p / (1 - p)))
    for x, got in zip(X[:5], phi):
        for f in range(3):
            others = [g for g in range(3) if g != f]
            want = sum(factorial(n) * factorial(2 - n) / 6 * t.weight * (_expected(t, x, {*s, f}) - _expected(t, x, set(s)))
                       for t in model.forest.trees for n in range(3) for s in combinations(others, n))
            assert got[f] == pytest.approx(want)
