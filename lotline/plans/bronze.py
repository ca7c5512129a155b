"""Bronze layer: land the raw feed unchanged, with lineage columns in front."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.columns import add_lineage, columns_first, normalize_column_names
from lotline.operators.profiling import null_profile as _null_profile
from lotline.plans import spec
from lotline.sources.listings import read_listings
from lotline.sources.tables import LayerStore, default_store

BRONZE_TABLE = "bronze_vehicles"
BRONZE_PROFILE_TABLE = "bronze_null_profile"


def bronze_from(raw: DataFrame, ingested_at: _dt.datetime) -> DataFrame:
    """Raw rows with normalised names and ``record_id``, ``ingestion_timestamp`` in front.

    Rows are neither dropped nor changed; extra input columns pass through.
    """
    df = add_lineage(normalize_column_names(raw), ingested_at)
    return columns_first(df, spec.LINEAGE_COLUMNS)


def land_bronze(spark: SparkSession, data_dir: str, store: LayerStore,
                ingested_at: _dt.datetime | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Replace the bronze table, verify its row count and profile it.

    ``raw`` holds the rows to land; by default they are the dataset's listings.
    """
    ingested_at = ingested_at or _dt.datetime.now(_dt.timezone.utc)
    raw = read_listings(spark, data_dir) if raw is None else raw
    bronze = store.write(bronze_from(raw, ingested_at), BRONZE_TABLE)
    expected = raw.agg(F.count(F.lit(1))).first()[0]
    store.verify(BRONZE_TABLE, expected)
    store.write(_null_profile(bronze, exclude=spec.LINEAGE_COLUMNS), BRONZE_PROFILE_TABLE)
    return bronze


def build_bronze(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Land the listing feed as the bronze table and return it read back."""
    return land_bronze(spark, data_dir, store or default_store(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per listing column (NaN counts for doubles), most missing first."""
    raw = read_listings(spark, data_dir)
    return _null_profile(normalize_column_names(raw), exclude=spec.LINEAGE_COLUMNS)
