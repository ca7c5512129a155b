"""Stored layers: bronze keeps every row, silver and gold match their reference SQL,
splits are written from the same rows, and the streaming jobs end where batch jobs do."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from lotline.plans import gold_sql, silver, silver_sql, spec
from lotline.plans.bronze import BRONZE_PROFILE_TABLE, build_bronze
from lotline.plans.gold import GOLD_TABLE, build_gold
from lotline.plans.layers import silver_table
from lotline.plans.silver import SILVER_AUDIT_TABLE, impute_engine_transmission_values, parse_fields
from lotline.sources import tables
from lotline.sources.listings import read_listings
from lotline.sources.tables import LayerStore, materialize

from oracle import assert_same, duck

SILVER_COLS = ["source_file", "listing_id", "Make", "Model", "Year", "Kilometres", "BodyType", "Engine",
               "Transmission", "Drivetrain", "ExteriorColour", "InteriorColour", "Passengers", "Doors",
               "FuelType", "City", "Highway", "Price"]
GOLD_COLS = ["Model", "listing_id", "source_file", "Make", "Year", "vehicle_age", "Kilometres", "BodyType",
             "engine_displacement", "cylinder_count", "Transmission", "Drivetrain", "FuelType", "City",
             "Highway", "avg_fuel_efficiency", "Price", "model_frequency", "model_frequency_log", "split"]


@pytest.fixture(scope="module")
def store(spark):
    return LayerStore(spark, os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"layers-{uuid.uuid4().hex}"))


def test_bronze_keeps_rows_and_adds_lineage(spark, odd_dir, store):
    raw = read_listings(spark, odd_dir)
    bronze = build_bronze(spark, odd_dir, store)
    assert bronze.columns[:3] == ["record_id", "ingestion_timestamp", "source_file"]
    assert bronze.count() == raw.count() == bronze.select("record_id").distinct().count()
    assert bronze.select(*raw.columns).exceptAll(raw).count() == 0
    assert bronze.select("ingestion_timestamp").distinct().count() == 1
    assert store.read(BRONZE_PROFILE_TABLE).count() == len(raw.columns) - 1  # source_file is lineage


def test_gold_build_matches_sql_and_writes_splits(spark, sf_small, store):
    gold = build_gold(spark, sf_small, store)
    con = duck(sf_small)
    assert_same(store.read("silver_vehicles").select(*SILVER_COLS), con,
                silver_sql.BUILD_SILVER_SQL.replace("SELECT * FROM silver", f"SELECT {', '.join(SILVER_COLS)} FROM silver"))
    assert_same(gold.select(*GOLD_COLS), con,
                gold_sql.BUILD_GOLD_SQL.replace("SELECT * FROM gold", f"SELECT {', '.join(GOLD_COLS)} FROM gold"))
    train, test = store.read(f"{GOLD_TABLE}_train"), store.read(f"{GOLD_TABLE}_test")
    assert train.count() + test.count() == gold.count()
    assert train.select(*GOLD_COLS).exceptAll(gold.filter("split = 'train'").select(*GOLD_COLS)).count() == 0
    audit = {r.stage: r for r in store.read(SILVER_AUDIT_TABLE).collect()}
    assert audit["require_consumption"].rows_after == store.read("silver_vehicles").count()


def _land(spark, d, work, files=6):
    df = spark.read.parquet(f"{d}/vehicle_listings.parquet")
    df.withColumn("__p", F.monotonically_increasing_id()).repartitionByRange(files, "__p").drop("__p") \
        .write.parquet(f"{work}/landing")
    return df


def _stop_after_first_batch(query):
    try:
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.5)
    finally:
        query.stop()


def test_replacing_a_table_leaves_its_readers_alone(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    first = store.write(spark.range(3), "numbers")
    store.write(spark.range(5), "numbers")
    assert (first.count(), store.count("numbers")) == (3, 5)
    with pytest.raises(Exception):
        store.write(spark.range(2).selectExpr("raise_error('stop') AS id"), "numbers")
    assert store.count("numbers") == 5


def test_ties_follow_raw_text(spark, sf_small):
    row = read_listings(spark, sf_small).filter("Make IS NOT NULL AND Model IS NOT NULL").limit(1)
    rows = row.withColumn("Engine", F.explode(F.array(F.lit("v6"), F.lit("V8"), F.lit(None))))
    filled = impute_engine_transmission_values(parse_fields(rows)).filter("raw_Engine IS NULL")
    assert [r.engine_imputed for r in filled.collect()] == ["V8"]


def test_stored_silver_has_record_ids(spark, sf_small):
    ids = silver_table(spark, sf_small).agg(F.count("*"), F.countDistinct("record_id")).first()
    assert ids[0] == ids[1] > 0


def test_relisted_vehicles_count_ids_from_their_first_posting(spark, odd_dir):
    posted = {}
    for r in silver._dedup_input(spark, odd_dir, silver.spec.AS_OF_YEAR).select(*silver.spec.DEDUP_KEYS, "listing_id", "listed_at").collect():
        ids = posted.setdefault(tuple(r)[:-2], {})
        ids[r.listing_id] = min(r.listed_at, ids.get(r.listing_id, r.listed_at))
    want = {k: (len(ids), min(ids.values()), max(ids.values())) for k, ids in posted.items() if len(ids) > 1}
    found = silver.relisted_vehicles(spark, odd_dir).collect()
    assert want and {tuple(r)[:-4]: tuple(r)[-4:-1] for r in found} == want
    assert all(r.span_days >= 0 for r in found)


def test_dedup_carries_each_value_once(spark):
    """Rows shuffled for the dedup hold neither their keys twice nor what follows from other columns."""
    types = {"listing_id": "bigint", "listed_at": "timestamp", "Year": "int", "Price": "double"}
    listings = spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in spec.LISTING_COLUMNS))
    groups = silver.dedup_groups(listings)
    carried = [line for line in groups._jdf.queryExecution().optimizedPlan().toString().splitlines() if "min(struct(" in line][-1]
    fields = carried[carried.index("min(struct("):].count(", f") + 1
    assert fields <= 20 and not {"km", "city", "highway", "raw_City", "raw_Engine"} & set(groups.columns)


def test_rows_are_shuffled_once_when_statistics_are_too_large_to_broadcast(spark):
    values = {"source_file": "a.csv", "Make": "M", "Model": "X", "Kilometres": "10 km", "Body_Type": "SUV", "Engine": "2.0L", "Transmission": "Manual",
              "Drivetrain": "FWD", "Exterior_Colour": "Red", "Interior_Colour": "Black", "Doors": "4 Door", "Fuel_Type": "Gas", "City": "9.0L", "Highway": "7.0L"}
    ids = spark.range(60).withColumnRenamed("id", "listing_id")
    listings = ids.select("listing_id", F.timestamp_seconds("listing_id").alias("listed_at"), F.lit(2020).alias("Year"), F.lit(5.0).alias("Passengers"),
                          (5000.0 + F.col("listing_id") % 10).alias("Price"), *[F.lit(v).alias(c) for c, v in values.items()])
    # Every second model and every third odometer is missing.
    listings = listings.withColumns({"Model": F.when(F.col("listing_id") % 2 == 0, F.col("Model")),
                                     "Kilometres": F.when(F.col("listing_id") % 3 > 0, F.col("Kilometres"))})
    listings = materialize(listings, "listings")
    stats = silver.silver_statistics(silver.parse_fields(listings))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        groups = silver.dedup_groups(listings, stats=stats)
        plan = groups._jdf.queryExecution().executedPlan().toString().split("Subqueries")[0]
        found = {(r["Model"], r["price"], r["listing_id"], r["__rows"]) for r in groups.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2
    assert found == {("X" if i % 2 == 0 else None, 5000.0 + i, i, 6) for i in range(10)}


def test_silver_statistics_keep_groups_in_memory(spark, sf_small, monkeypatch):
    setting, seen = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", {}

    def note(df, name):
        seen[name] = int(spark.conf.get(setting))
        return df

    monkeypatch.setattr(tables, "materialize", note)
    silver.silver_statistics(silver.parse_fields(read_listings(spark, sf_small)))
    assert seen == dict.fromkeys(["odometer_statistics", "model_statistics"], tables.GROUPS_IN_MEMORY)
