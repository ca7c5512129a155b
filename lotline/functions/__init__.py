"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They compile to native Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from lotline.functions.parsing import (
    DEFAULT_FUEL_RULES,
    digits_only,
    normalize_text,
    parse_fuel_consumption,
    parse_odometer,
    standardize_fuel_type,
    strip_consumption_text,
)
from lotline.functions.vehicle import (
    avg_fuel_efficiency,
    cylinder_count,
    engine_displacement,
    impute_doors,
    impute_passengers,
    log_frequency,
    price_per_km,
    vehicle_age,
)
from lotline.functions.hashing import md5_prefix_uint, unit_interval_hash

__all__ = [
    "DEFAULT_FUEL_RULES", "digits_only", "normalize_text", "parse_fuel_consumption",
    "parse_odometer", "standardize_fuel_type", "strip_consumption_text",
    "avg_fuel_efficiency", "cylinder_count", "engine_displacement", "impute_doors",
    "impute_passengers", "log_frequency", "price_per_km", "vehicle_age",
    "md5_prefix_uint", "unit_interval_hash",
]
