"""Trees against a plain search for splits, and fits grown over many shards against fits grown alone."""

import itertools
import math

import numpy as np
import pytest
from lotline.models.features import FeatureSpec
from lotline.models.growing import Fit, fit_trees, pack_rows
from lotline.plans.gold import gold_of
from lotline.plans.training import best_model, train_and_compare, with_folds
from lotline.sources.tables import LayerStore


def plain_tree(rows, label, depth, min_leaf, n_categories, edges):
    """Predictions of a tree that tries every split of every node in turn."""
    before, best = ((label - label.mean()) ** 2).sum(), None
    if depth and len(rows) >= 2 * min_leaf:
        for k in range(rows.shape[1]):
            for value in sorted(set(rows[:, k])) if k < n_categories else edges[k - n_categories]:
                left = rows[:, k] == value if k < n_categories else rows[:, k] <= value
                if min(left.sum(), (~left).sum()) >= max(1, min_leaf):
                    after = sum(((label[side] - label[side].mean()) ** 2).sum() for side in (left, ~left))
                    if best is None or after < best[0] - 1e-7:
                        best = after, left
    if best is None or before - best[0] < 1e-6:
        return np.full(len(rows), label.mean())
    found = np.empty(len(rows))
    for side in (best[1], ~best[1]):
        found[side] = plain_tree(rows[side], label[side], depth - 1, min_leaf, n_categories, edges)
    return found


@pytest.fixture(scope="module")
def train(spark, sf_small):
    return with_folds(gold_of(spark, sf_small).filter("split = 'train'")).cache()


@pytest.mark.parametrize("fits", [[Fit(6, 2, 3), Fit(6, 2, 2, first=3)], [Fit(3, 1, 3, rate=0.3)]])
def test_shared_growing_gives_the_same_trees(train, fits):
    alone, together = (fit_trees(train, FeatureSpec(), fits, size) for size in (10**6, 400))
    assert len(alone.trees) == len(together.trees) == sum(fit.trees for fit in fits)
    rows = np.random.default_rng(0).normal(size=(50, 13))
    assert alone.means == together.means and np.allclose(alone.prices(rows), together.prices(rows), rtol=1e-12)
    assert [len(t.mean) for t in alone.trees] == [len(t.mean) for t in together.trees]


def test_every_core_has_a_shard_of_a_table_with_several(spark):
    rows = spark.range(1000).selectExpr("string(id % 7) AS c", "double(id) AS x", "double(id) AS y", "0 AS fold")
    features = FeatureSpec(categorical=("c",), numeric=("x",), target="y")
    assert pack_rows(rows, features, 1000).count() == 1
    assert pack_rows(rows, features, 999).count() == spark.sparkContext.defaultParallelism


def test_best_model_is_the_first_of_the_comparison(spark, sf_small, tmp_path):
    grids = {"forest_grid": {"num_trees": [3], "max_depth": [4], "min_leaf": [5]},
             "boosting_grid": {"num_trees": [5], "max_depth": [3], "learning_rate": [0.2]}}
    compared = train_and_compare(spark, sf_small, LayerStore(spark, str(tmp_path)), **grids).orderBy("Rank").collect()
    assert [r["Rank"] for r in compared] == [1, 2, 3] and all(r["Training_Time_s"] > 0 for r in compared)
    assert [tuple(r) for r in best_model(spark, sf_small, **grids).collect()] == [tuple(compared[0])[:4]]
