"""Price regressors, with the encoding fitted on the same training rows.

A ``PriceModel`` couples an encoding with a fitted model, so scoring applies
exactly the preprocessing the model was trained with.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.models.features import FeatureEncoding, FeatureSpec, fit_encoding
from lotline.models.growing import Fit, feature_values, fit_trees
from lotline.sources.tables import materialize


@dataclass
class PriceModel:
    name: str
    encoding: FeatureEncoding | TreeFeatures
    model: object
    params: dict = field(default_factory=dict)
    training_seconds: float = 0.0

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Score rows: encode, predict, and drop the feature vector."""
        feats = self.encoding.transform(df, "__features", sparse=True)
        self.model.setFeaturesCol("__features").setPredictionCol(out)
        return self.model.transform(feats).drop("__features")

    @property
    def version(self) -> str:
        settings = ",".join(f"{k}={v}" for k, v in sorted(self.params.items()))
        return f"{self.name}[{settings}]" if settings else self.name


def arranged(train: DataFrame, feature_spec: FeatureSpec) -> DataFrame:
    """``train`` in partitions and an order that depend on its values alone.

    Sums of doubles depend on their order, so this makes a refit on the same
    rows give the same model, however they arrive. Partitions
    hold about ``ROWS_PER_TASK`` rows: small tables are not cut up for the sake
    of idle cores, which would cost more in scheduling than it saves.
    """
    values = [*feature_spec.categorical, *feature_spec.numeric, feature_spec.target]
    parts = -(-train.count() // ROWS_PER_TASK) or 1
    return train.withColumn("__place", F.xxhash64(*values)).repartition(parts, "__place").sortWithinPartitions("__place", *values)


ROWS_PER_TASK = 50_000
#: Up to here the sums of products of all pairs of features are solved at once.
PAIRED_FEATURES = 4_000
TOLERANCE = 1e-10


class LeastSquares:
    """Exact ordinary least squares with an intercept; the solution of minimum norm if there are several.

    Tasks sum the products of all pairs of columns over their rows. The system
    of these sums has one row for each feature, whatever the number of rows,
    and is solved on the driver. With more features than ``paired`` the system
    is not written down: conjugate gradients multiply by it in passes over the
    rows, starting from zero, which leads to the same solution.
    """

    def __init__(self, size: int, paired: int = PAIRED_FEATURES) -> None:
        self.size, self.paired = size, paired

    def fit(self, data: DataFrame) -> LinearModel:
        """``data`` has sparse ``features`` (``at``, ``value``) and a ``label``."""
        rows = data.select(F.col("features.at").alias("at"), F.col("features.value").alias("value"), "label")
        if rows.isEmpty():
            raise ValueError("no rows to fit a linear model on")
        solution = self._solved(rows) if self.size <= self.paired else self._approached(rows)
        return LinearModel(float(solution[0]), solution[1:])

    def _sums(self, rows: DataFrame, of_rows: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> pd.DataFrame:
        """The sum over all rows of a vector that ``of_rows`` makes of places, values and labels; only what is not zero."""
        def partial_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for frame in frames:
                if len(frame):
                    # The intercept takes place 0.
                    ones = np.ones((len(frame), 1))
                    at = np.hstack([0 * ones.astype(int), np.stack(frame["at"]) + 1])
                    found = of_rows(at, np.hstack([ones, np.stack(frame["value"])]), frame["label"].to_numpy())
                    total = found if total is None else total + found
            if total is not None:
                place = np.flatnonzero(total)
                yield pd.DataFrame({"place": place, "total": total[place]})

        return (rows.mapInPandas(partial_sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
                .toPandas().sort_values("place"))

    def _solved(self, rows: DataFrame) -> np.ndarray:
        width = self.size + 3      # intercept, features, the place of unknown values, label

        def products(at: np.ndarray, value: np.ndarray, label: np.ndarray) -> np.ndarray:
            dense = np.zeros((len(at), width))
            dense[np.arange(len(at))[:, None], at] = value
            dense[:, -2], dense[:, -1] = 0.0, label
            return (dense.T @ dense).ravel()

        sums, system = self._sums(rows, products), np.zeros(width * width)
        system[sums["place"]] = sums["total"]
        system = system.reshape(width, width)
        return np.linalg.pinv(system[:-2, :-2], rcond=1e-11, hermitian=True) @ system[:-2, -1]

    def _approached(self, rows: DataFrame) -> np.ndarray:
        size = self.size + 2
        context = rows.sparkSession.sparkContext

        def spread(at: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(at.ravel(), weights.ravel(), size)

        def summed(of_rows: Callable) -> np.ndarray:
            sums, total = self._sums(rows, of_rows), np.zeros(size)
            total[sums["place"]] = sums["total"]
            total[-1] = 0.0      # unknown values have no coefficient
            return total

        left = summed(lambda at, value, label: spread(at, value * label[:, None]))
        solution, direction, error = np.zeros(size), left, left @ left
        enough = TOLERANCE**2 * error
        for _ in range(2 * size):
            if error <= enough:
                break
            sent = context.broadcast(direction)
            product = summed(lambda at, value, label: spread(at, value * (value * sent.value[at]).sum(axis=1, keepdims=True)))
            step = error / (direction @ product)
            solution, left = solution + step * direction, left - step * product
            before, error = error, left @ left
            direction = left + error / before * direction
        return solution[:-1]


@dataclass
class LinearModel:
    """A fitted linear model with the calls that ``PriceModel`` makes."""

    intercept: float
    coefficients: np.ndarray
    features_col: str = "features"
    prediction_col: str = "prediction"

    def setFeaturesCol(self, name: str) -> LinearModel:
        self.features_col = name
        return self

    def setPredictionCol(self, name: str) -> LinearModel:
        self.prediction_col = name
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        sent = df.sparkSession.sparkContext.broadcast((self.intercept, np.append(self.coefficients, 0.0)))

        @F.pandas_udf("double")
        def priced(at: pd.Series, value: pd.Series) -> pd.Series:
            intercept, coefficients = sent.value
            return pd.Series(intercept + (coefficients[np.stack(at)] * np.stack(value)).sum(axis=1) if len(at) else np.zeros(0))

        return df.withColumn(self.prediction_col, priced(f"{self.features_col}.at", f"{self.features_col}.value"))


@dataclass
class TreeFeatures:
    """The encoding of tree models: categories and numbers as they are, without slots or scaling."""

    spec: FeatureSpec

    def transform(self, df: DataFrame, out: str = "features", sparse: bool = False) -> DataFrame:
        return df.withColumn(out, feature_values(self.spec))


TREES_PER_TASK = 10


def fit_linear(train: DataFrame, feature_spec: FeatureSpec = FeatureSpec()) -> PriceModel:
    """OLS; each categorical's first training value is the reference level (no slot)."""
    start = time.perf_counter()
    encoding = fit_encoding(train, feature_spec, drop_first=True)
    data = encoding.transform(arranged(train, feature_spec), sparse=True).select("features", F.col(feature_spec.target).cast("double").alias("label"))
    model = LeastSquares(encoding.size).fit(materialize(data.filter("label IS NOT NULL"), "linear-rows"))
    return PriceModel("Linear Regression", encoding, model, {}, time.perf_counter() - start)


def fit_random_forest(train: DataFrame, num_trees: int = 50, max_depth: int = 10, min_leaf: int = 5,
                      feature_spec: FeatureSpec = FeatureSpec()) -> PriceModel:
    """Bagged regression trees; every feature is a split candidate at every node."""
    start = time.perf_counter()
    parts = [Fit(max_depth, min_leaf, min(TREES_PER_TASK, num_trees - first), first) for first in range(0, num_trees, TREES_PER_TASK)]
    params = {"num_trees": num_trees, "max_depth": max_depth, "min_leaf": min_leaf}
    return PriceModel("Random Forest", TreeFeatures(feature_spec), fit_trees(train, feature_spec, parts), params, time.perf_counter() - start)


def fit_gradient_boosting(train: DataFrame, num_trees: int = 50, max_depth: int = 7, learning_rate: float = 0.2,
                          feature_spec: FeatureSpec = FeatureSpec()) -> PriceModel:
    """Squared-error boosted trees: each is fitted to what the ones before it leave over."""
    start = time.perf_counter()
    model = fit_trees(train, feature_spec, [Fit(max_depth, 1, num_trees, rate=learning_rate)])
    params = {"num_trees": num_trees, "max_depth": max_depth, "learning_rate": learning_rate}
    return PriceModel("Gradient Boosting", TreeFeatures(feature_spec), model, params, time.perf_counter() - start)
