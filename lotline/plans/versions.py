"""What a later feed changed in the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.changes import table_changes
from lotline.plans.bronze import land_bronze
from lotline.plans.silver import write_silver
from lotline.sources.listings import read_listings
from lotline.sources.tables import LayerStore, default_store

VEHICLE_IDENTITY = ["Make", "Model", "Year", "Kilometres", "Price", "BodyType", "Engine", "Transmission"]
VEHICLE_DETAILS = ["listing_id", "source_file", "Drivetrain", "ExteriorColour", "InteriorColour", "Passengers", "Doors",
                   "FuelType", "City", "Highway"]
SILVER_CHANGES_TABLE = "silver_changes"
FIRST_NEW_FILE = "listings-2024-07-01"


def compare_silver_versions(spark: SparkSession, data_dir: str, first_new_file: str = FIRST_NEW_FILE,
                            store: LayerStore | None = None) -> DataFrame:
    """Vehicles that feed files from ``first_new_file`` on added to silver, removed from it or altered.

    Later files can change vehicles that they do not mention, since missing
    values are filled from statistics of all listings. Both versions stay in
    the store, in ``before`` and ``after``; the table of changes beside them
    holds the new values, so that the old version can be brought up to date
    with ``apply_changes``.
    """
    if store is None:
        layers = default_store(spark, data_dir)
        store = LayerStore(spark, layers.path("silver_versions"), layers.fmt)
    listings = read_listings(spark, data_dir)

    def build(version: str, rows: DataFrame) -> DataFrame:
        target = LayerStore(spark, store.path(version), store.fmt)
        return write_silver(land_bronze(spark, data_dir, target, raw=rows), target).select(*VEHICLE_IDENTITY, *VEHICLE_DETAILS)

    before = build("before", listings.filter(F.col("source_file") < first_new_file))
    changes = store.write(table_changes(before, build("after", listings), VEHICLE_IDENTITY), SILVER_CHANGES_TABLE)
    return changes.select(*VEHICLE_IDENTITY, "change", "changed_columns")
