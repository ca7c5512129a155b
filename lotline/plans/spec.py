"""Vehicle settings shared by the recipe: column names, keys, bounds."""

from __future__ import annotations

from lotline.operators.filtering import RangeRule

# The listing columns in table order, as the feed delivers them.
LISTING_COLUMNS = [
    "listing_id", "source_file", "listed_at", "Year", "Make", "Model", "Kilometres", "Body_Type",
    "Engine", "Transmission", "Drivetrain", "Exterior_Colour", "Interior_Colour", "Passengers",
    "Doors", "Fuel_Type", "City", "Highway", "Price",
]

# Stable row order: source file, then listing id, then every other listing column
# in table order (ascending, NULLs first, text by code point).
ROW_ORDER = ["source_file", "listing_id"] + [
    c for c in LISTING_COLUMNS if c not in ("source_file", "listing_id")
]

LINEAGE_COLUMNS = ["record_id", "ingestion_timestamp", "source_file"]

AS_OF_YEAR = 2025
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8

# Plausible ranges, bounds inclusive; checked in this order.
MIN_YEAR, MIN_PRICE, MAX_PRICE, MIN_KM, MAX_KM = 1990, 1000, 1_000_000, 0, 500_000


def range_rules(as_of_year: int = AS_OF_YEAR) -> list[RangeRule]:
    return [
        RangeRule("year", "year", MIN_YEAR, as_of_year + 1),
        RangeRule("price", "price", MIN_PRICE, MAX_PRICE),
        RangeRule("kilometres", "km_imputed", MIN_KM, MAX_KM),
    ]


# Imputation groups.
ODOMETER_KEYS = ["Make", "Model", "Year"]
MAKE_MODEL_KEYS = ["Make", "Model"]

# One vehicle identity: rows sharing these values are one vehicle.
DEDUP_KEYS = ["Make", "Model", "year", "km_imputed", "price", "Body_Type",
              "engine_imputed", "transmission_imputed"]

# Model inputs.
CATEGORICAL_FEATURES = ["Make", "BodyType", "FuelType", "Transmission", "Drivetrain"]
NUMERIC_FEATURES = ["Kilometres", "City", "Highway", "vehicle_age", "avg_fuel_efficiency",
                    "engine_displacement", "cylinder_count", "model_frequency_log"]
TARGET = "Price"
