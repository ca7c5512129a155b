"""Model jobs: feature vectors, the three price models, tuning, comparison,
the fixed scoring model and batch scoring.

Training rows are the gold 'train' split; every model is scored on the gold
'test' split. Results that take long to compute (grid searches) are kept per
session and input, so the comparison, the best-model pick and the full
refresh reuse one search instead of repeating it.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import threading

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.models.features import FeatureSpec, fit_encoding
from lotline.models.growing import TreeModel
from lotline.models.regressors import (
    PriceModel,
    TreeFeatures,
    fit_gradient_boosting as _fit_gradient_boosting,
    fit_linear,
    fit_random_forest as _fit_random_forest,
)
from lotline.models.trees import Tree
from lotline.models.tuning import BOOSTING_GRID, FOREST_GRID, SearchResult, tune_boosting, tune_forest
from lotline.operators.diagnostics import prediction_summary, regression_metric_aggs
from lotline.operators.sampling import hash_fold
from lotline.plans.gold import gold_of
from lotline.plans.layers import input_signature
from lotline.sources.tables import LayerStore, default_store

COMPARISON_TABLE = "model_comparison"
PREDICTIONS_TABLE = "vehicle_price_predictions"
_ID = ["listing_id", "source_file"]

_log = logging.getLogger(__name__)
_lock = threading.Lock()
_searches: dict[tuple, SearchResult] = {}


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    gold = gold_of(spark, data_dir)
    return gold.filter(F.col("split") == "train"), gold.filter(F.col("split") == "test")


def with_folds(train: DataFrame, k: int = 3) -> DataFrame:
    return train.withColumn("fold", hash_fold("listing_id", k))


def search_on(spark: SparkSession, data_dir: str, kind: str, train: DataFrame | None = None,
              grid: dict | None = None) -> SearchResult:
    """The grid search of ``kind`` ('forest' or 'boosting') over a dataset's training rows.

    ``train`` defaults to the gold training split; rows passed instead are
    always searched anew. ``grid`` defaults to the full grid of the kind. One
    search per session, input and grid is kept.
    """
    grid = grid or (FOREST_GRID if kind == "forest" else BOOSTING_GRID)
    key = (spark.sparkContext.applicationId, kind, input_signature(spark, data_dir), tuple((k, tuple(v)) for k, v in grid.items()))
    with _lock:
        hit = _searches.get(key) if train is None else None
    if hit is not None:
        return hit
    if train is None:
        train, _ = _train_test(spark, data_dir)
    train = with_folds(train)
    result = tune_forest(train, grid=grid) if kind == "forest" else tune_boosting(train, grid=grid)
    with _lock:
        _searches[key] = result
    return result


# ---------------------------------------------------------------- jobs

def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot categories and standardised numbers per gold row, fitted on training rows."""
    gold = gold_of(spark, data_dir)
    enc = fit_encoding(gold.filter(F.col("split") == "train"))
    out = enc.transform(gold, "features")
    return out.select(*_ID, "split", F.col("Price").alias("label"), "features")


def _scored(model: PriceModel, test: DataFrame) -> DataFrame:
    return model.predict(test).select(*_ID, "Price", "prediction")


def fit_linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price model on training rows, scored on test rows."""
    train, test = _train_test(spark, data_dir)
    return _scored(fit_linear(train), test)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 50 trees, depth 10, at least 5 rows per leaf, scored on test rows."""
    train, test = _train_test(spark, data_dir)
    return _scored(_fit_random_forest(train, 50, 10, 5), test)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees: 50 trees, depth 7, learning rate 0.2, scored on test rows."""
    train, test = _train_test(spark, data_dir)
    return _scored(_fit_gradient_boosting(train, 50, 7, 0.2), test)


def tune_random_forest(spark: SparkSession, data_dir: str, store: LayerStore | None = None,
                       grid: dict | None = None) -> DataFrame:
    """Three-fold grid search of forest settings; the best is refitted and kept as a model."""
    result = search_on(spark, data_dir, "forest", grid=grid)
    save_model(result.best_model, store or default_store(spark, data_dir), "tuned_random_forest")
    return result.scores


def tune_gradient_boosting(spark: SparkSession, data_dir: str, store: LayerStore | None = None,
                           grid: dict | None = None) -> DataFrame:
    """Three-fold grid search of boosting settings; the best is refitted and kept as a model."""
    result = search_on(spark, data_dir, "boosting", grid=grid)
    save_model(result.best_model, store or default_store(spark, data_dir), "tuned_gradient_boosting")
    return result.scores


TREE_PARTS = {"feature": "int32", "low": "float64", "high": "float64", "left": "int32", "mean": "float64"}


def save_model(model: PriceModel, store: LayerStore, name: str) -> str:
    """Store a tree model under the layer store: its trees as a table, everything else as JSON."""
    trees = [(k, *(getattr(tree, part).astype(kind).tobytes() for part, kind in TREE_PARTS.items())) for k, tree in enumerate(model.model.trees)]
    store.write(store.spark.createDataFrame(trees, "tree int, " + ", ".join(f"{part} binary" for part in TREE_PARTS)), f"models/{name}/trees")
    spec, fitted = model.encoding.spec, model.model
    params = {"name": model.name, "params": model.params, "categorical": spec.categorical, "numeric": spec.numeric, "target": spec.target,
              "means": fitted.means, "depth": fitted.depth, "base": fitted.base, "rate": fitted.rate, "n_trees": len(trees)}
    store.write(store.spark.createDataFrame([(json.dumps(params),)], "settings string"), f"models/{name}/settings")
    return store.path(f"models/{name}")


def compare_models(models: list[PriceModel], test: DataFrame, seconds: dict[str, float]) -> DataFrame:
    """One row per model: test RMSE, MAE, R2, training seconds and rank by RMSE.

    The predictions of all models are columns of the same test rows, so one
    aggregation computes every model's metrics.
    """
    scored = test
    names = []
    for i, m in enumerate(models):
        col = f"__p{i}"
        scored = m.predict(scored, col)
        names.append((m.name, col))
    aggs = [a for i, (_, col) in enumerate(names) for a in regression_metric_aggs("Price", col, f"m{i}__")]
    one = scored.agg(*aggs)
    long = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("Model"), F.col(f"m{i}__rmse").alias("RMSE"), F.col(f"m{i}__mae").alias("MAE"),
                 F.col(f"m{i}__r2").alias("R2"), F.lit(float(seconds[name])).alias("Training_Time_s"))
        for i, (name, _) in enumerate(names)
    ])).alias("m")).select("m.*")
    from lotline.operators.ranking import rank_by

    return rank_by(long, [F.col("RMSE").asc_nulls_last(), F.col("Model").asc()], "Rank")


def comparison_of(spark: SparkSession, data_dir: str, forest_grid: dict | None = None,
                  boosting_grid: dict | None = None) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    linear = fit_linear(train)
    forest = search_on(spark, data_dir, "forest", grid=forest_grid)
    boost = search_on(spark, data_dir, "boosting", grid=boosting_grid)
    seconds = {linear.name: linear.training_seconds, forest.best_model.name: forest.seconds,
               boost.best_model.name: boost.seconds}
    return compare_models([linear, forest.best_model, boost.best_model], test, seconds)


def train_and_compare(spark: SparkSession, data_dir: str, store: LayerStore | None = None,
                      forest_grid: dict | None = None, boosting_grid: dict | None = None) -> DataFrame:
    """Linear, tuned forest and tuned boosting compared on test rows; the table is replaced.

    The best model (lowest test RMSE, ties by name) is logged as the pick.
    """
    store = store or default_store(spark, data_dir)
    out = store.write(comparison_of(spark, data_dir, forest_grid, boosting_grid), COMPARISON_TABLE)
    best = out.orderBy(F.col("RMSE").asc_nulls_last(), F.col("Model").asc()).select("Model", "RMSE").first()
    if best is not None:
        _log.info("best model: %s (test RMSE %.2f)", best["Model"], best["RMSE"])
    return out


def best_model(spark: SparkSession, data_dir: str, forest_grid: dict | None = None,
               boosting_grid: dict | None = None) -> DataFrame:
    """The model with the lowest test RMSE (ties by name)."""
    comparison = comparison_of(spark, data_dir, forest_grid, boosting_grid)
    return comparison.orderBy(F.col("RMSE").asc_nulls_last(), F.col("Model").asc()).limit(1) \
        .select("Model", "RMSE", "MAE", "R2")


# ---------------------------------------------------------------- scoring

def load_model(store: LayerStore, name: str) -> PriceModel:
    """A tree model that ``save_model`` stored, ready to predict; fails if it is missing or incomplete."""
    saved = json.loads(store.read(f"models/{name}/settings").first()["settings"])
    rows = sorted(store.read(f"models/{name}/trees").collect(), key=lambda row: row["tree"])
    if len(rows) != saved["n_trees"]:
        raise ValueError(f"the model in {store.path(f'models/{name}')} has {len(rows)} of {saved['n_trees']} trees")
    trees = [Tree(*(np.frombuffer(row[part], kind) for part, kind in TREE_PARTS.items())) for row in rows]
    features = FeatureSpec(tuple(saved["categorical"]), tuple(saved["numeric"]), saved["target"])
    fitted = TreeModel(len(features.categorical), saved["means"], trees, saved["depth"], saved["base"], saved["rate"])
    return PriceModel(saved["name"], TreeFeatures(features), fitted, saved["params"])


SCORING_PARAMS = {"num_trees": 100, "max_depth": 10, "min_leaf": 5}


def fit_scoring_model(train: DataFrame) -> PriceModel:
    """The fixed scoring model: a forest of 100 trees, depth 10, at least 5 rows per leaf."""
    return _fit_random_forest(train, **SCORING_PARAMS)


def batch_predict(model: PriceModel, rows: DataFrame, keep: list[str],
                  scored_at: _dt.datetime | None = None) -> DataFrame:
    """Score rows, keep the listed columns that exist, stamp time and model version."""
    scored_at = scored_at or _dt.datetime.now(_dt.timezone.utc)
    scored = model.predict(rows)
    present = [c for c in keep if c in rows.columns]
    return scored.select(*present, "prediction",
                         F.lit(scored_at).cast("timestamp").alias("prediction_timestamp"),
                         F.lit(model.version).alias("model_version"))


PREDICTION_KEEP = ["record_id", "Make", "Model", "Year", "Kilometres", "Price"]


def score_and_evaluate(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Fit the scoring forest, write test predictions, and evaluate the stored predictions."""
    from lotline.plans.scoring import scoring_model

    store = store or default_store(spark, data_dir)
    _, test = _train_test(spark, data_dir)
    model = scoring_model(spark, data_dir)
    stored = store.write(batch_predict(model, test, PREDICTION_KEEP), PREDICTIONS_TABLE)
    expected = test.agg(F.count(F.lit(1))).first()[0]
    store.verify(PREDICTIONS_TABLE, expected)
    metrics = stored.agg(*regression_metric_aggs("Price", "prediction"))
    summary = prediction_summary(stored)
    return summary.select("n", metrics.select("rmse").scalar().alias("rmse"),
                          metrics.select("mae").scalar().alias("mae"), metrics.select("r2").scalar().alias("r2"),
                          "min_actual", "max_actual", "mean_actual", "min_predicted", "max_predicted",
                          "mean_predicted")
