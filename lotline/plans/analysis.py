"""Exploratory tables over the gold layer: counts, prices, depreciation,
correlations, histograms, box plots, samples and approximate sketches.

Each job computes over every gold row (no sampling); ranks always carry a
tie-break so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.ranking import rank_by
from lotline.operators.sampling import sample_if_large as _sample_if_large
from lotline.operators.sampling import smallest_by_hash
from lotline.operators.statistics import (
    box_stats,
    distribution_summary,
    equal_width_histograms,
    lower_triangle,
    pearson_pairs,
)
from lotline.plans import spec
from lotline.plans.gold import gold_of
from lotline.plans.silver import parse_fields
from lotline.sources.listings import read_listings


def counts_by(gold: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Rows per key value, ranked by count descending then key ascending."""
    counts = gold.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return rank_by(counts, [F.col("count").desc(), F.col(key).asc()], "rank", limit)


def price_by(gold: DataFrame, key: str, limit: int | None = None, ranked: bool = True) -> DataFrame:
    """Mean price and row count per key value, ranked by mean price descending then key."""
    out = gold.groupBy(key).agg(F.avg("Price").alias("avg_price"), F.count(F.lit(1)).alias("count"))
    if not ranked:
        return out
    return rank_by(out, [F.col("avg_price").desc(), F.col(key).asc()], "rank", limit)


def top_by_median(gold: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k groups with the highest exact median, ranked, ties by key."""
    out = gold.groupBy(key).agg(F.median(value).alias("median_price"), F.count(F.lit(1)).alias("count"))
    return rank_by(out, [F.col("median_price").desc(), F.col(key).asc()], "rank", k)


# ---------------------------------------------------------------- jobs

def count_by_make(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k makes with the most cleaned listings."""
    return counts_by(gold_of(spark, data_dir), "Make", k)


def count_by_body_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per body type, most common first."""
    return counts_by(gold_of(spark, data_dir), "BodyType")


def price_by_make(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean price and count for the k makes with the highest mean price."""
    return price_by(gold_of(spark, data_dir), "Make", k)


def price_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depreciation table: mean price and count per vehicle age, youngest first."""
    return price_by(gold_of(spark, data_dir), "vehicle_age", ranked=False).orderBy("vehicle_age")


def price_by_body_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count per body type, dearest first."""
    return price_by(gold_of(spark, data_dir), "BodyType")


def price_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count per standardised fuel type, dearest first."""
    return price_by(gold_of(spark, data_dir), "FuelType")


def depreciation_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median price and count for every (make, age) pair."""
    return gold_of(spark, data_dir).groupBy("Make", "vehicle_age").agg(
        F.avg("Price").alias("avg_price"), F.median("Price").alias("median_price"),
        F.count(F.lit(1)).alias("count"))


TARGET_CORRELATION_FEATURES = ["Kilometres", "Year", "vehicle_age", "City", "Highway", "avg_fuel_efficiency"]
CORRELATION_COLUMNS = ["Price", "Kilometres", "vehicle_age", "City", "Highway", "avg_fuel_efficiency",
                       "engine_displacement", "cylinder_count"]


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price with odometer, year, age and consumption."""
    pairs = [("Price", f) for f in TARGET_CORRELATION_FEATURES]
    out = pearson_pairs(gold_of(spark, data_dir), pairs)
    return out.select(F.col("y").alias("feature"), "n", F.col("r").alias("correlation"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations, lower triangle, among price and numeric features."""
    return pearson_pairs(gold_of(spark, data_dir), lower_triangle(CORRELATION_COLUMNS))


VALUE_HISTOGRAM_BINS = {"Price": 50, "Kilometres": 50, "Year": 20, "vehicle_age": 20}


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of price, odometer, year and age, empty bins included."""
    return equal_width_histograms(gold_of(spark, data_dir), VALUE_HISTOGRAM_BINS)


def price_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and exact median price."""
    s = distribution_summary(gold_of(spark, data_dir), "Price")
    return s.select("n", F.col("min").alias("min_price"), F.col("max").alias("max_price"),
                    F.col("mean").alias("mean_price"), F.col("median").alias("median_price"))


def top_body_types_by_median(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k body types with the highest median price."""
    return top_by_median(gold_of(spark, data_dir), "BodyType", "Price", k)


def body_type_box_stats(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Box-plot statistics of price for the k body types with the highest median price.

    The chosen body types are at most k rows, so they are broadcast into a
    semi-join that keeps their listings.
    """
    gold = gold_of(spark, data_dir)
    top = top_by_median(gold, "BodyType", "Price", k).select("BodyType")
    chosen = gold.join(F.broadcast(top), "BodyType", "left_semi")
    return box_stats(chosen, "BodyType", "Price")


def random_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = spec.SPLIT_SEED) -> DataFrame:
    """A repeatable pseudo-random handful of cleaned listings for spot checks."""
    gold = gold_of(spark, data_dir)
    text = F.concat_ws(":", F.lit(str(seed)), F.lit("rows"), F.col("listing_id").cast("string"),
                       F.col("source_file"))
    out = smallest_by_hash(gold, n, text, [F.col("Price").asc(), F.col("Kilometres").asc()])
    return out.select("listing_id", "source_file", "Make", "Model", "Year", "Kilometres", "Price", "g")


def sample_if_large(spark: SparkSession, data_dir: str, fraction: float = 0.1, threshold: int = 10000,
                    seed: int = spec.SPLIT_SEED) -> DataFrame:
    """Every cleaned listing when the table is small, else a repeatable hash sample of about ``fraction``."""
    gold = gold_of(spark, data_dir)
    text = F.concat(F.lit(f"{seed}:sample:"), F.col("listing_id").cast("string"))
    out = _sample_if_large(gold, fraction, threshold, text)
    return out.select("listing_id", "source_file", "split", "Make", "Model", "Year", "Kilometres", "Price")


# Sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per make from a bounded-memory quantile sketch."""
    q = F.percentile_approx("Price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = gold_of(spark, data_dir).groupBy("Make").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("Make", "n", F.col("q")[0].cast("double").alias("p25"),
                      F.col("q")[1].cast("double").alias("p50"), F.col("q")[2].cast("double").alias("p75"))


def approx_distinct_models_by_make(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct model names per make over the raw feed (HyperLogLog++)."""
    return read_listings(spark, data_dir).groupBy("Make").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("Model", rsd).cast("bigint").alias("distinct_models"))


def approx_global_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate global medians of parsed odometer and consumption, the imputation fallbacks."""
    df = parse_fields(read_listings(spark, data_dir))
    cols = {"km": "km", "city": "city", "highway": "highway"}
    return df.agg(
        *[F.count(c).alias(f"n_{name}") for name, c in cols.items()],
        *[F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).cast("double").alias(f"median_{name}")
          for name, c in cols.items()],
    )
