"""Model properties on small inputs and on the stored sample data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.models.features import FeatureSpec, fit_encoding
from lotline.models.regressors import LeastSquares, fit_gradient_boosting, fit_linear, fit_random_forest
from lotline.plans.gold import gold_of
from lotline.plans.predictions import compare_baselines
from lotline.plans.training import load_model, save_model
from lotline.sources.tables import LayerStore

SMALL = FeatureSpec(categorical=("c",), numeric=("x",), target="y")


def test_one_hot_and_scaling(spark):
    train = spark.createDataFrame([("a", 1.0, 0.0), ("b", 2.0, 0.0), ("c", 3.0, 0.0)], "c string, x double, y double")
    rows = spark.createDataFrame([("a", 1.0), ("z", 2.0), ("b", 3.0)], "c string, x double")
    full = [r.features for r in fit_encoding(train, SMALL).transform(rows).collect()]
    assert np.allclose([f[3] for f in full], [-1.224745, 0.0, 1.224745], atol=1e-6)
    dropped = [r.features[:2] for r in fit_encoding(train, SMALL, drop_first=True).transform(rows).collect()]
    assert dropped == [[0.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_vectors_of_several_categories_are_laid_in_runs(spark):
    """Known, unknown and missing values of two categories; no step tests every slot of every row."""
    features = FeatureSpec(categorical=("c", "d"), numeric=("x",), target="y")
    columns = "c string, d string, x double, y double"
    encoding = fit_encoding(spark.createDataFrame([("a", "p", 1.0, 0.0), ("b", "q", 1.0, 0.0)], columns), features)
    rows = [("a", "q"), ("b", None), (None, "p"), ("z", "z")]
    found = encoding.transform(spark.createDataFrame([(*row, 1.0, 0.0) for row in rows], columns))
    assert [r.features[:4] for r in found.collect()] == [[1, 0, 0, 1], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]]
    assert "array_contains" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_constant_numeric_scales_to_zero(spark):
    train = spark.createDataFrame([("a", 5.0, 1.0), ("a", 5.0, 2.0)], "c string, x double, y double")
    enc = fit_encoding(train, SMALL)
    assert [r.features for r in enc.transform(train).collect()] == [[1.0, 0.0], [1.0, 0.0]]


def test_linear_matches_least_squares(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(0, 1, 300)
    cats = rng.choice(["p", "q", "r"], 300)
    y = 3 + 2 * x + np.array([{"p": 0, "q": 5, "r": -4}[c] for c in cats]) + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame([(str(c), float(a), float(b)) for c, a, b in zip(cats, x, y)],
                               "c string, x double, y double")
    model = fit_linear(df, SMALL)
    pred = np.array([r.prediction for r in model.predict(df).collect()])
    xs = (x - x.mean()) / x.std()
    design = np.column_stack([np.ones(300), cats == "q", cats == "r", xs]).astype(float)
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(pred, design @ beta, rtol=1e-8, atol=1e-6)


def test_linear_is_exact_on_dependent_columns(spark, sf_mid):
    gold = gold_of(spark, sf_mid)
    train, test = gold.filter("split = 'train'"), gold.filter("split = 'test'")
    encoding = fit_encoding(train, drop_first=True)

    def design(rows):
        return np.array([[1.0, *r.features] for r in rows])

    known = encoding.transform(train).select("features", "Price").collect()
    beta = np.linalg.lstsq(design(known), np.array([r.Price for r in known]), rcond=None)[0]
    found = encoding.transform(fit_linear(train).predict(test)).select("features", "prediction").collect()
    assert np.allclose([r.prediction for r in found], design(found) @ beta, rtol=1e-6)


def test_many_features_give_the_same_solution(spark):
    # Made-up rows whose two categories say the same, so many solutions fit equally well.
    rng = np.random.default_rng(4)
    spec = FeatureSpec(categorical=("c", "d"), numeric=("x",), target="y")
    rows = [(f"v{k % 23}", f"w{k % 23}", float(rng.normal()), float(k % 23 * 10 + rng.normal())) for k in range(400)]
    df = spark.createDataFrame(rows, "c string, d string, x double, y double")
    encoding = fit_encoding(df, spec)
    data = encoding.transform(df, sparse=True).selectExpr("features", "y AS label")
    paired, passes = LeastSquares(encoding.size).fit(data), LeastSquares(encoding.size, paired=0).fit(data)
    assert np.allclose(paired.coefficients, passes.coefficients, atol=1e-6) and paired.intercept == pytest.approx(passes.intercept)


def test_a_column_with_very_many_values_is_encoded(spark):
    df = spark.range(300_000).selectExpr("concat('v', id) AS c", "CAST(id AS double) AS x", "1.0D AS y")
    encoding = fit_encoding(df, SMALL)
    assert encoding.size == 300_001
    places = encoding.transform(df, sparse=True).selectExpr("c", "features.at[0] AS at")
    assert places.agg(F.count_distinct("at"), F.min("at"), F.max("at")).first() == (300_000, 0, 299_999)
    assert [r.at for r in places.filter("c IN ('v0', 'v1', 'v10', 'v99999')").orderBy("c").collect()] == [0, 1, 2, 299_999]
    unseen = encoding.transform(spark.createDataFrame([("z", 1.0), (None, 1.0)], "c string, x double"), sparse=True)
    assert [r.features.at[0] for r in unseen.collect()] == [300_001, 300_001]


@pytest.fixture(scope="module")
def gold_small(spark, sf_small):
    return gold_of(spark, sf_small)


def _r2(df):
    m = df.agg(F.sum((F.col("Price") - F.col("prediction")) ** 2).alias("sse"),
               (F.var_pop("Price") * F.count("Price")).alias("sst")).first()
    return 1 - m.sse / m.sst


def test_ensembles_are_bounded_repeatable_and_beat_make_mean(spark, sf_small, gold_small):
    train = gold_small.filter("split = 'train'")
    test = gold_small.filter("split = 'test'")
    base = {r.model: r.r2 for r in compare_baselines(spark, sf_small).collect()}["make_mean"]
    forest = fit_random_forest(train, 20, 6, 5)
    p1 = forest.predict(test).select("listing_id", "prediction").orderBy("listing_id").collect()
    p2 = fit_random_forest(train.repartition(7), 20, 6, 5).predict(test).select("listing_id", "prediction").orderBy("listing_id").collect()
    assert p1 == p2
    lo, hi = train.agg(F.min("Price"), F.max("Price")).first()
    assert all(lo <= r.prediction <= hi for r in p1)
    assert _r2(forest.predict(test)) > base
    boost = fit_gradient_boosting(train, 20, 4, 0.2)
    assert _r2(boost.predict(test)) > base


def test_saved_model_prices_as_before(spark, gold_small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    model = fit_random_forest(gold_small.filter("split = 'train'"), 5, 4, 5)
    save_model(model, store, "forest")
    loaded = load_model(store, "forest")
    assert loaded.version == model.version
    both = loaded.predict(model.predict(gold_small, "before"), "after")
    assert both.filter("before != after OR after IS NULL").isEmpty()
    with pytest.raises(Exception):
        load_model(store, "never saved")
