"""Silver layer: parse, standardise, impute, range-filter and deduplicate listings.

Statistics (medians and first values) are taken over every input row before
any filtering, in the same order as the cleaning steps. They are computed
with two grouped aggregations, one per key level, joined to each other while
still small and then attached to the rows with a single join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import (
    impute_doors,
    impute_passengers,
    normalize_text,
    parse_fuel_consumption,
    parse_odometer,
    standardize_fuel_type,
)
from lotline.operators.dedup import duplicate_groups as _duplicate_groups
from lotline.operators.dedup import first_per_key
from lotline.operators.filtering import filter_ranges, range_rejects, require_any
from lotline.operators.imputation import (
    first_present_aggs,
    impute_group_first,
    impute_group_median,
    median_aggs,
    present_or,
)
from lotline.operators.joins import attach_small, join_on_keys
from lotline.operators.profiling import stage_audit
from lotline.plans import spec
from lotline.sources.listings import read_listings
from lotline.sources.tables import LayerStore, default_store, materialize, materialize_groups

SILVER_TABLE = "silver_vehicles"
QUARANTINE_TABLE = "range_filter_rejects"


# ---------------------------------------------------------------- row-local steps

#: Parsed columns take these names in another case, which Spark does not tell apart.
RAW_TEXT = ("Engine", "Transmission", "Fuel_Type", "City", "Highway")


def parse_fields(df: DataFrame) -> DataFrame:
    """Add parsed numbers and standardised text; raw text of the same name moves to ``raw_<name>``."""
    return df.withColumns({f"raw_{c}": F.col(c) for c in RAW_TEXT} | {
        "year": F.col("Year").cast("int"),
        "price": F.col("Price").cast("double"),
        "km": parse_odometer("Kilometres"),
        "city": parse_fuel_consumption("City"),
        "highway": parse_fuel_consumption("Highway"),
        "fuel_type": standardize_fuel_type("Fuel_Type"),
        "engine": normalize_text("Engine"),
        "transmission": normalize_text("Transmission"),
    })


def impute_seats_and_doors(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "passengers_imputed": impute_passengers("Passengers", "Body_Type"),
        "doors_imputed": impute_doors("Doors", "Body_Type"),
    })


def row_order(df: DataFrame) -> list[str]:
    """The stable row order, plus ``record_id`` as a last tie-break when present.

    Rows from CSV files are ordered by file and line, others by their raw values.
    """
    if "line_no" in df.columns:
        return ["source_file", "line_no"]
    raw = [f"raw_{c}" if f"raw_{c}" in df.columns else c for c in spec.ROW_ORDER]
    return raw + (["record_id"] if "record_id" in df.columns else [])


# ---------------------------------------------------------------- imputation

def impute_odometer_values(parsed: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """km_imputed from the (Make, Model, Year) median, else the global median."""
    out = impute_group_median(parsed, {"km": "km_imputed"}, spec.ODOMETER_KEYS, fit=fit,
                              group_flag={"km": "km_group_has_value"})
    return out.withColumn("was_imputed", F.col("km").isNull())


def impute_engine_transmission_values(parsed: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    return impute_group_first(parsed, {"engine": "engine_imputed", "transmission": "transmission_imputed"},
                              spec.MAKE_MODEL_KEYS, row_order(parsed), fit=fit)


def impute_consumption_values(parsed: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    return impute_group_median(parsed, {"city": "city_imputed", "highway": "highway_imputed"},
                               spec.MAKE_MODEL_KEYS, fit=fit)


def silver_statistics(fit: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Imputation statistics fitted on parsed rows, one aggregation for each level of keys.

    Returns the (Make, Model, Year) km medians, the (Make, Model) first engine
    and transmission and city and highway medians, each stored once with a
    row per group, and the global medians as scalar subqueries. Each
    aggregation reads only the columns it needs.
    """
    by_year = materialize_groups(fit.groupBy(*spec.ODOMETER_KEYS).agg(*median_aggs(["km"])), spec.ODOMETER_KEYS, "odometer_statistics")
    by_model = materialize_groups(fit.groupBy(*spec.MAKE_MODEL_KEYS).agg(
        *first_present_aggs(["engine", "transmission"], row_order(fit)), *median_aggs(["city", "highway"])),
        spec.MAKE_MODEL_KEYS, "model_statistics")
    overall = materialize(fit.agg(*[F.median(c).alias(c) for c in ("km", "city", "highway")]), "global_medians")
    return by_year, by_model, {c: overall.select(c).scalar() for c in overall.columns}


def with_vehicle(df: DataFrame) -> DataFrame:
    """Add ``vehicle``: make, model and year as one value, in which NULL equals NULL.

    Spark can join on it and then group by it and more without shuffling again.
    """
    return df.withColumn("vehicle", F.struct(*[F.col(c).alias(c) for c in spec.ODOMETER_KEYS]))


def apply_silver_statistics(parsed: DataFrame, by_year: DataFrame, by_model: DataFrame, g: dict,
                            fitted_on_input: bool = False) -> DataFrame:
    """Fill km, engine, transmission, city and highway; add seat and door values.

    When the statistics were fitted on these very rows, every row's
    (Make, Model, Year) group exists, so the two statistics tables are
    joined to each other first and the rows need a single join, on
    ``vehicle``, which stays in the result. Other rows
    (scoring requests) get two joins with the stored tables, since their year
    may be unseen; these write nothing, so a stream can call them for ever.
    """
    if fitted_on_input:
        stats = with_vehicle(join_on_keys(by_year, by_model, spec.MAKE_MODEL_KEYS)).drop(*spec.ODOMETER_KEYS)
        out = attach_small(with_vehicle(parsed), stats, ["vehicle"], "silver_group_statistics", null_safe=False)
    else:
        out = join_on_keys(parsed, by_year, spec.ODOMETER_KEYS)
        out = join_on_keys(out, by_model, spec.MAKE_MODEL_KEYS)
    out = out.withColumns({
        "km_imputed": F.coalesce(F.col("km").cast("double"), F.col("__group_median_km"), g["km"]),
        "was_imputed": F.col("km").isNull(),
        "engine_imputed": present_or(F.col("engine"), F.col("__group_first_engine")),
        "transmission_imputed": present_or(F.col("transmission"), F.col("__group_first_transmission")),
        "city_imputed": F.coalesce(F.col("city"), F.col("__group_median_city"), g["city"]),
        "highway_imputed": F.coalesce(F.col("highway"), F.col("__group_median_highway"), g["highway"]),
    })
    out = out.drop("__group_median_km", "__group_first_engine", "__group_first_transmission",
                   "__group_median_city", "__group_median_highway")
    return impute_seats_and_doors(out)


def impute_all(parsed: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Every silver imputation; ``fit`` supplies the statistics' rows (default: the input itself)."""
    by_year, by_model, g = silver_statistics(parsed if fit is None else fit)
    return apply_silver_statistics(parsed, by_year, by_model, g, fitted_on_input=fit is None)


# ---------------------------------------------------------------- filtering and dedup

def deduplicate(df: DataFrame, extra_aggs=()) -> DataFrame:
    """One row per vehicle identity; the first row in row order survives."""
    return first_per_key(df, spec.DEDUP_KEYS, row_order(df), extra_aggs)



def project_silver(df: DataFrame, processed_at: _dt.datetime) -> DataFrame:
    """The 21 silver columns, named and typed."""
    lineage = [F.col("record_id").cast("bigint"), F.col("ingestion_timestamp")] \
        if "record_id" in df.columns else [F.lit(None).cast("bigint").alias("record_id"),
                                           F.lit(None).cast("timestamp").alias("ingestion_timestamp")]
    return df.select(
        *lineage,
        "source_file", "listing_id", "Make", "Model",
        F.col("Year").cast("int").alias("Year"),
        F.col("km_imputed").alias("Kilometres"),
        F.col("Body_Type").alias("BodyType"),
        F.col("engine_imputed").alias("Engine"),
        F.col("transmission_imputed").alias("Transmission"),
        "Drivetrain",
        F.col("Exterior_Colour").alias("ExteriorColour"),
        F.col("Interior_Colour").alias("InteriorColour"),
        F.col("passengers_imputed").alias("Passengers"),
        F.col("doors_imputed").alias("Doors"),
        F.col("fuel_type").alias("FuelType"),
        F.col("city_imputed").alias("City"),
        F.col("highway_imputed").alias("Highway"),
        F.col("price").alias("Price"),
        F.lit(processed_at).cast("timestamp").alias("silver_processing_timestamp"),
    )


def processing_time() -> _dt.datetime:
    """The job time stamped on a layer's rows."""
    return _dt.datetime.now(_dt.timezone.utc)



#: The vehicle identity with make, model and year as one value. Numbers come first, since they tell most rows apart when sorting.
_IDENTITY = ["price", "km_imputed", "vehicle", "Body_Type", "engine_imputed", "transmission_imputed"]

#: What silver is made of besides the identity and the row order.
_CARRIED = {"record_id", "ingestion_timestamp", "source_file", "listing_id", "listed_at", "drivetrain", "exterior_colour", "interior_colour",
            "passengers", "doors", "raw_fuel_type", "city_imputed", "highway_imputed"}


def dedup_groups(listings: DataFrame, as_of_year: int = spec.AS_OF_YEAR, stats: tuple | None = None) -> DataFrame:
    """Deduplicated, range-filtered rows, each with ``__rows``: the input rows it stands for.

    ``stats`` are statistics already fitted on these listings (see ``silver_statistics``).
    All kept rows pass through a shuffle, so they carry only what silver needs;
    values that follow from a row alone are worked out for the survivors. If
    the statistics are too large to broadcast, the rows were already dealt by
    ``vehicle`` to join them and are not shuffled a second time.
    """
    parsed = parse_fields(listings)
    stats = silver_statistics(parsed) if stats is None else stats
    kept = filter_ranges(apply_silver_statistics(parsed, *stats, fitted_on_input=True), spec.range_rules(as_of_year))
    order = [c for c in row_order(kept) if c not in spec.ODOMETER_KEYS]
    wanted = _CARRIED | {c.lower() for c in _IDENTITY}
    ordered = wanted | {c.lower() for c in order}
    groups = first_per_key(kept.select(*[c for c in kept.columns if c.lower() in ordered]), _IDENTITY, order, [F.count(F.lit(1)).alias("__rows")])
    groups = groups.select("vehicle.Make", "vehicle.Model", F.col("vehicle.Year").alias("year"),
                           *[c for c in groups.columns if c.lower() in wanted - {"vehicle"}], "__rows")
    return impute_seats_and_doors(groups.withColumn("fuel_type", standardize_fuel_type("raw_Fuel_Type")))


def counts_from_groups(listings: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of stage counts: input, after the range filter, after dedup, after the consumption check.

    The input count is a plain row count of the source (answered from Parquet
    footers); the rest come from one aggregation over the deduplicated groups.
    """
    total = listings.select(F.count(F.lit(1))).scalar()
    counts = groups.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("after_range"),
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.coalesce(F.col("city_imputed"), F.col("highway_imputed")).isNotNull())
        .alias("after_consumption"),
    )
    return counts.select(total.alias("input"), "*")


AUDIT_STAGES = [
    ("range_filter", "input", "after_range"),
    ("deduplicate", "after_range", "after_dedup"),
    ("require_consumption", "after_dedup", "after_consumption"),
]


# ---------------------------------------------------------------- jobs

_ID = ["listing_id", "source_file"]


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed odometer and consumption numbers and standardised text, one row per listing."""
    df = parse_fields(read_listings(spark, data_dir))
    return df.select(*_ID, "year", "price", "km", "city", "highway", "fuel_type", "engine", "transmission")


def impute_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer readings filled from the (Make, Model, Year) median, else the global median."""
    df = impute_odometer_values(parse_fields(read_listings(spark, data_dir)))
    return df.select(*_ID, "Make", "Model", "Year", "km", "km_imputed", "was_imputed")


def imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose odometer was missing, the value filled in, and whether it came from the group."""
    df = impute_odometer_values(parse_fields(read_listings(spark, data_dir)))
    return df.filter(F.col("was_imputed")).select(
        *_ID, "Make", "Model", "Year", "Kilometres", "km_imputed",
        F.when(F.col("km_group_has_value"), F.lit("group")).otherwise(F.lit("global")).alias("source"))


def impute_engine_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine and transmission text filled from the first present value of the same make and model."""
    df = impute_engine_transmission_values(parse_fields(read_listings(spark, data_dir)))
    return df.select(*_ID, "Make", "Model", "engine", "engine_imputed", "transmission", "transmission_imputed")


def impute_fuel_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and highway consumption filled from the (Make, Model) median, else the global median."""
    df = impute_consumption_values(parse_fields(read_listings(spark, data_dir)))
    return df.select(*_ID, "Make", "Model", "city", "city_imputed", "highway", "highway_imputed")


def impute_passengers_doors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat counts from body-type defaults and door text as a number."""
    df = impute_seats_and_doors(read_listings(spark, data_dir))
    return df.select(*_ID, "Body_Type", "Passengers", "Doors", "passengers_imputed", "doors_imputed")


def _ranged(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_odometer_values(parse_fields(read_listings(spark, data_dir)))


def filter_listing_ranges(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR) -> DataFrame:
    """Listings whose year, price and imputed odometer lie in the plausible ranges."""
    df = filter_ranges(_ranged(spark, data_dir), spec.range_rules(as_of_year))
    return df.select(*_ID, "year", "price", "km_imputed")


def range_filter_rejects(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR,
                         store: LayerStore | None = None) -> DataFrame:
    """Listings the range filter removes, with the first bound broken, written as a quarantine table."""
    store = store or default_store(spark, data_dir)
    df = range_rejects(_ranged(spark, data_dir), spec.range_rules(as_of_year))
    return store.write(df.select(*_ID, "year", "price", "km_imputed", "reason"), QUARANTINE_TABLE)


def _dedup_input(spark: SparkSession, data_dir: str, as_of_year: int) -> DataFrame:
    from lotline.plans.layers import listing_statistics

    parsed = parse_fields(read_listings(spark, data_dir))
    imputed = apply_silver_statistics(parsed, *listing_statistics(spark, data_dir), fitted_on_input=True)
    return filter_ranges(imputed, spec.range_rules(as_of_year))


def deduplicate_listings(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR) -> DataFrame:
    """One listing per vehicle identity after the range filter; the first in row order survives."""
    from lotline.plans.layers import dedup_groups_table

    df = dedup_groups_table(spark, data_dir) if as_of_year == spec.AS_OF_YEAR \
        else deduplicate(_dedup_input(spark, data_dir, as_of_year))
    return df.select(*_ID, "listed_at", *spec.DEDUP_KEYS)


def duplicate_groups(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR) -> DataFrame:
    """Vehicle identities held by two or more rows, with counts and the surviving listing id."""
    df = _dedup_input(spark, data_dir, as_of_year)
    out = _duplicate_groups(df, spec.DEDUP_KEYS, row_order(df), "listing_id", "survivor_listing_id")
    return out.select(*spec.DEDUP_KEYS, F.col("group_rows").cast("bigint"),
                      F.col("distinct_ids").cast("bigint").alias("distinct_listing_ids"),
                      "survivor_listing_id")


def relisted_vehicles(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR) -> DataFrame:
    """Vehicle identities sold under two or more listing ids, with the days between first and last listing.

    An id counts from its earliest posting, so ads delivered again under the
    same id neither count as relisted nor stretch the span.
    """
    from lotline.plans.profiles import utc_date

    keys = spec.DEDUP_KEYS
    per_id = _dedup_input(spark, data_dir, as_of_year).groupBy(*keys, "listing_id").agg(F.min("listed_at").alias("listed_at"))
    return (per_id.groupBy(*keys).agg(F.count(F.lit(1)).alias("listing_ids"), F.min("listed_at").alias("first_listed_at"),
                                      F.max("listed_at").alias("last_listed_at"))
            .filter("listing_ids > 1")
            .withColumn("span_days", F.datediff(utc_date("last_listed_at"), utc_date("first_listed_at"))))


def cleaning_audit(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR) -> DataFrame:
    """Rows entering and leaving each row-removing step of the silver build."""
    from lotline.plans.layers import dedup_groups_table

    listings = read_listings(spark, data_dir)
    groups = dedup_groups_table(spark, data_dir) if as_of_year == spec.AS_OF_YEAR \
        else dedup_groups(listings, as_of_year)
    return stage_audit(counts_from_groups(listings, groups), AUDIT_STAGES)


def build_silver(spark: SparkSession, data_dir: str, as_of_year: int = spec.AS_OF_YEAR,
                 store: LayerStore | None = None) -> DataFrame:
    """Land bronze, then write the clean silver table from it and return it read back."""
    from lotline.plans.bronze import land_bronze

    store = store or default_store(spark, data_dir)
    bronze = land_bronze(spark, data_dir, store)
    return write_silver(bronze, store, as_of_year)


SILVER_STAGING_TABLE = "silver_dedup_groups"
SILVER_AUDIT_TABLE = "silver_cleaning_audit"


def write_silver(bronze: DataFrame, store: LayerStore, as_of_year: int = spec.AS_OF_YEAR,
                 processed_at: _dt.datetime | None = None) -> DataFrame:
    """Replace the silver table from stored bronze rows; return it read back.

    The deduplicated groups are stored once with their row counts. Silver is
    projected from them, and the cleaning audit (rows before and after the
    range filter, the dedup and the consumption check) is computed from them
    and stored beside silver, so the bronze rows are read only once.
    """
    processed_at = processed_at or _dt.datetime.now(_dt.timezone.utc)
    groups = store.write(dedup_groups(bronze, as_of_year), SILVER_STAGING_TABLE)
    kept = require_any(groups, ["city_imputed", "highway_imputed"])
    silver = store.write(project_silver(kept, processed_at), SILVER_TABLE)
    audit = store.write(stage_audit(counts_from_groups(bronze, groups), AUDIT_STAGES), SILVER_AUDIT_TABLE)
    n = store.verify(SILVER_TABLE)
    final = audit.filter(F.col("stage") == "require_consumption").select("rows_after").first()[0]
    if final != n:
        raise RuntimeError(f"silver holds {n} rows but the audit expects {final}")
    return silver
