"""Gold layer: derived and imputed features, train/test split and model frequencies.

The split is a hash of the listing id, so it is the same whatever the
partitioning or row order, and all rows of one listing fall on one side.
Model frequencies are fitted on training rows only and joined to both
splits, so test rows never influence a feature.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import (
    avg_fuel_efficiency,
    cylinder_count,
    engine_displacement,
    log_frequency,
    price_per_km,
    unit_interval_hash,
    vehicle_age,
)
from lotline.operators.encoding import fit_frequencies, frequency_encode
from lotline.operators.imputation import impute_group_median
from lotline.operators.joins import join_on_keys
from lotline.operators.profiling import percentage
from lotline.plans import spec
from lotline.plans.silver import write_silver
from lotline.sources.tables import LayerStore, default_store

GOLD_TABLE = "gold_vehicles"
GOLD_SPLIT_SUMMARY_TABLE = "gold_split_summary"


def derive_features(silver: DataFrame, as_of_year: int = spec.AS_OF_YEAR) -> DataFrame:
    """Age, average consumption, price per km, displacement and cylinders from silver columns."""
    return silver.withColumns({
        "vehicle_age": vehicle_age("Year", as_of_year).cast("int"),
        "avg_fuel_efficiency": avg_fuel_efficiency("City", "Highway"),
        "price_per_km": price_per_km("Price", "Kilometres"),
        "engine_displacement": engine_displacement("Engine"),
        "cylinder_count": cylinder_count("Engine"),
    })


def impute_engine_feature_values(df: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Displacement and cylinders from the (Make, Model) median, else the overall median."""
    return impute_group_median(df, {"engine_displacement": "engine_displacement_imputed",
                                    "cylinder_count": "cylinder_count_imputed"},
                               spec.MAKE_MODEL_KEYS, fit=fit)


def split_hash(id_col: str = "listing_id", seed: int = spec.SPLIT_SEED) -> Column:
    """``md5('<seed>:<id>')`` prefix as a fraction in [0, 1); a NULL id counts as empty text."""
    return unit_interval_hash(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))))


def assign_split(df: DataFrame, seed: int = spec.SPLIT_SEED,
                 train_fraction: float = spec.TRAIN_FRACTION) -> DataFrame:
    """Add ``h`` and ``split`` ('train' when h < train_fraction, else 'test')."""
    out = df.withColumn("h", split_hash("listing_id", seed))
    return out.withColumn("split", F.when(F.col("h") < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def split_silver(silver: DataFrame, seed: int = spec.SPLIT_SEED) -> DataFrame:
    return assign_split(silver, seed)


def encode_model_frequency(df: DataFrame) -> DataFrame:
    """Attach training-row counts per Model and their log to every row."""
    freq = fit_frequencies(df.filter(F.col("split") == "train"), "Model", "model_frequency")
    out = frequency_encode(df, freq, "Model", "model_frequency", default=1)
    return out.withColumn("model_frequency_log", log_frequency("model_frequency"))


def fill_unknown(df: DataFrame, columns: list[str], label: str = "Unknown") -> DataFrame:
    """NULL or empty categories become ``label``."""
    return df.withColumns({c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(label)) for c in columns})


def gold_from(silver: DataFrame, as_of_year: int = spec.AS_OF_YEAR, seed: int = spec.SPLIT_SEED,
              processed_at: _dt.datetime | None = None) -> DataFrame:
    """The gold table as a lazy plan over silver rows."""
    processed_at = processed_at or _dt.datetime.now(_dt.timezone.utc)
    df = impute_engine_feature_values(derive_features(silver, as_of_year))
    df = encode_model_frequency(split_silver(df, seed))
    df = fill_unknown(df, spec.CATEGORICAL_FEATURES)
    df = df.filter(F.col("Price").isNotNull())
    return df.select(
        "Model", "record_id", "ingestion_timestamp", "source_file", "listing_id", "Make", "Year",
        F.col("vehicle_age").cast("double").alias("vehicle_age"), "Kilometres", "BodyType",
        F.col("engine_displacement_imputed").alias("engine_displacement"),
        F.col("cylinder_count_imputed").alias("cylinder_count"),
        "Transmission", "Drivetrain", "FuelType", "City", "Highway", "avg_fuel_efficiency", "Price",
        F.lit(processed_at).cast("timestamp").alias("gold_processing_timestamp"),
        F.col("model_frequency").cast("bigint"), "model_frequency_log", "split",
    )


def gold_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of a dataset, stored once per session and input (see ``layers``)."""
    from lotline.plans.layers import gold_table

    return gold_table(spark, data_dir)


def split_summary_of(gold: DataFrame) -> DataFrame:
    """Rows and share per split; both splits appear, with 0 rows if empty."""
    counts = gold.agg(F.count_if(F.col("split") == "train").alias("train"),
                      F.count_if(F.col("split") == "test").alias("test"),
                      F.count(F.lit(1)).alias("total"))
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).cast("bigint").alias("rows"))
                               for s in ("train", "test")]))
    out = counts.select(rows.alias("r"), "total")
    return out.select("r.split", "r.rows", percentage(F.col("r.rows"), F.col("total")).alias("pct"))


# ---------------------------------------------------------------- jobs

_ID = ["listing_id", "source_file"]


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotline.plans.layers import silver_table

    return silver_table(spark, data_dir)


def derive_vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, average consumption, price per km, displacement and cylinders per silver listing."""
    df = derive_features(_silver(spark, data_dir))
    return df.select(*_ID, "Engine", "vehicle_age", "avg_fuel_efficiency", "price_per_km",
                     "engine_displacement", "cylinder_count")


def impute_engine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displacement and cylinders filled from the (Make, Model) median, else the overall median."""
    df = impute_engine_feature_values(derive_features(_silver(spark, data_dir)))
    return df.select(*_ID, "Make", "Model", "engine_displacement", "engine_displacement_imputed",
                     "cylinder_count", "cylinder_count_imputed")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = spec.SPLIT_SEED) -> DataFrame:
    """Train or test per silver listing from a hash of its id, about 80/20."""
    return split_silver(_silver(spark, data_dir), seed).select(*_ID, "h", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of rows per split of the gold table."""
    return split_summary_of(gold_of(spark, data_dir))


def fit_model_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per model name."""
    train = split_silver(_silver(spark, data_dir)).filter(F.col("split") == "train")
    return fit_frequencies(train, "Model", "model_frequency")


def frequency_encode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's training model frequency and its log, unseen models counted as 1."""
    df = encode_model_frequency(split_silver(_silver(spark, data_dir)))
    return df.select(*_ID, "Model", "split", F.col("model_frequency").cast("bigint"), "model_frequency_log")


def unseen_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models present in test rows and absent from training rows, with test row counts."""
    df = split_silver(_silver(spark, data_dir))
    test = df.filter(F.col("split") == "test").groupBy("Model").agg(F.count(F.lit(1)).alias("test_rows"))
    train_models = df.filter(F.col("split") == "train").select("Model").distinct()
    return join_on_keys(test, train_models, ["Model"], how="left_anti")


def assign_cv_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three cross-validation folds over training rows from a hash of the listing id."""
    from lotline.operators.sampling import hash_fold

    train = gold_of(spark, data_dir).filter(F.col("split") == "train")
    return train.select(*_ID, hash_fold("listing_id", k).alias("fold"))


def write_gold(silver: DataFrame, store: LayerStore, as_of_year: int = spec.AS_OF_YEAR,
               seed: int = spec.SPLIT_SEED) -> DataFrame:
    """Replace gold, then write train and test from the stored gold rows; verify the counts."""
    gold = store.write(gold_from(silver, as_of_year, seed), GOLD_TABLE)
    splits = store.write_splits(gold, GOLD_TABLE)
    summary = store.write(split_summary_of(gold), GOLD_SPLIT_SUMMARY_TABLE)
    expected = dict(summary.select("split", "rows").collect())
    for name, df in splits.items():
        store.verify(f"{GOLD_TABLE}_{name}", expected[name])
    store.verify(GOLD_TABLE, sum(expected.values()))
    return gold


def build_gold(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Land bronze and silver, then write gold with its train and test tables; return gold."""
    from lotline.plans.bronze import land_bronze

    store = store or default_store(spark, data_dir)
    silver = write_silver(land_bronze(spark, data_dir, store), store)
    return write_gold(silver, store)
