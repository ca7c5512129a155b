"""Deterministic stand-in price predictors and the error analyses over them.

The make-mean predictor (mean training price of the same make, else the
mean training price) gives exact, reproducible predictions, so every error
table downstream can be checked value for value. The same diagnostics run on
the predictions of the models in ``lotline.plans.training``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.diagnostics import (
    error_stats as _error_stats,
    hexbin_counts,
    prediction_errors as _prediction_errors,
    prediction_summary as _prediction_summary,
    regression_metric_aggs,
    regression_metrics as _regression_metrics,
    residuals_with_identity_line,
)
from lotline.operators.joins import attach_small
from lotline.operators.ranking import rank_by
from lotline.operators.statistics import equal_width_histograms
from lotline.plans.gold import gold_of

PREDICTION_COLUMNS = ["listing_id", "source_file", "Make", "Model", "Year", "Kilometres", "Price", "prediction"]


def group_mean_predictor(train: DataFrame, rows: DataFrame, keys: list[str], fallback=None,
                         target: str = "Price", out: str = "prediction") -> DataFrame:
    """Predict the mean training target of the row's group, else ``fallback``.

    ``fallback`` defaults to the mean training target (a scalar subquery).
    The per-group means (one row per group) are stored and broadcast after a
    size check, else joined with a shuffle join.
    """
    means = train.groupBy(*keys).agg(F.avg(target).alias("__group_mean"))
    if fallback is None:
        fallback = train.select(F.avg(target)).scalar()
    joined = attach_small(rows, means, keys, "group_means")
    return joined.withColumn(out, F.coalesce(F.col("__group_mean"), fallback)).drop("__group_mean")


def make_mean_predictions(gold: DataFrame) -> DataFrame:
    """Test rows with the make-mean prediction."""
    train = gold.filter(F.col("split") == "train")
    test = gold.filter(F.col("split") == "test")
    return group_mean_predictor(train, test, ["Make"]).select(*PREDICTION_COLUMNS)


def baseline_predictions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_mean_predictions(gold_of(spark, data_dir))


def errors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prediction_errors(baseline_predictions_of(spark, data_dir))


# ---------------------------------------------------------------- jobs

def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training price of the same make for each test listing, else the overall training mean."""
    return baseline_predictions_of(spark, data_dir)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, absolute and percentage error per predicted listing."""
    return errors_of(spark, data_dir).select("listing_id", "source_file", "Price", "prediction", "residual",
                                             "absolute_error", "percentage_error")


def error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, min and max of absolute error and mean percentage error."""
    return _error_stats(errors_of(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and mean of actual and predicted prices."""
    return _prediction_summary(baseline_predictions_of(spark, data_dir))


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual per listing, with the identity line's range."""
    out = residuals_with_identity_line(baseline_predictions_of(spark, data_dir))
    return out.select("listing_id", "source_file", "actual", "predicted", "residual", "line_low", "line_high")


def actual_vs_predicted_hexbin(spark: SparkSession, data_dir: str, gridsize: int = 40) -> DataFrame:
    """Hexagonal-cell counts of (actual, predicted) price pairs; empty cells omitted."""
    return hexbin_counts(baseline_predictions_of(spark, data_dir), "Price", "prediction", gridsize)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R squared of the predictions."""
    return _regression_metrics(baseline_predictions_of(spark, data_dir))


def error_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction error per make, worst (highest mean absolute error) first."""
    per_make = errors_of(spark, data_dir).groupBy("Make").agg(
        F.count(F.lit(1)).alias("n"), F.avg("absolute_error").alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        F.avg("percentage_error").alias("mean_pct_error"))
    return rank_by(per_make, [F.col("mean_abs_error").desc(), F.col("Make").asc()], "rank")


ERROR_HISTOGRAM_BINS = {"residual": 50, "absolute_error": 50}


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of residual and absolute error, empty bins included."""
    return equal_width_histograms(errors_of(spark, data_dir), ERROR_HISTOGRAM_BINS)


BASELINE_MODELS = ("global_mean", "make_mean", "make_age_mean")


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the global-mean, make-mean and make-and-age-mean predictors by test RMSE.

    All three predictions are columns of the same test rows, so one
    aggregation computes every predictor's metrics.
    """
    gold = gold_of(spark, data_dir)
    train = gold.filter(F.col("split") == "train")
    test = gold.filter(F.col("split") == "test")
    global_mean = train.select(F.avg("Price")).scalar()
    rows = group_mean_predictor(train, test, ["Make"], out="make_mean")
    rows = group_mean_predictor(train, rows, ["Make", "vehicle_age"], fallback=F.col("make_mean"),
                                out="make_age_mean")
    rows = rows.withColumn("global_mean", global_mean)
    metrics = rows.agg(*[a for m in BASELINE_MODELS for a in regression_metric_aggs("Price", m, f"{m}__")])
    long = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"{m}__rmse").alias("rmse"), F.col(f"{m}__mae").alias("mae"),
                 F.col(f"{m}__r2").alias("r2"))
        for m in BASELINE_MODELS
    ])).alias("m")).select("m.*")
    ranked = rank_by(long, [F.col("rmse").asc_nulls_last(), F.col("model").asc()], "rank")
    return ranked.withColumn("best", F.col("rank") == 1)
