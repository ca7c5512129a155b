"""New layers from CSV, published names, saved models, sale comparison and mispriced listings."""

import math

import pytest
from lotline.plans import catalog, ingest
from lotline.plans.gold import gold_of
from lotline.plans.layers import input_signature
from lotline.sources.tables import LayerStore


def test_gold_from_csv_uses_typed_rows_only(spark, sf_small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    gold = ingest.build_gold_from_csv(spark, sf_small, store)
    rows, silver = store.read(ingest.CSV_ROWS_TABLE), store.read("silver_vehicles")
    assert gold.columns == gold_of(spark, sf_small).columns
    assert 0 < gold.count() == silver.count() <= rows.count()
    assert gold.join(rows, ["listing_id", "source_file"], "left_anti").filter("listing_id IS NOT NULL").isEmpty()
    parts = store.read("gold_vehicles_train").count() + store.read("gold_vehicles_test").count()
    assert parts == gold.count() and gold.filter("record_id IS NULL").isEmpty()


def test_layers_can_be_queried_by_name(spark, sf_small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    first = sorted(catalog.catalog_layers(spark, sf_small, store).collect())
    assert {r.table_name for r in first} == set(catalog.LAYER_TABLES)
    price = next(r for r in first if r.table_name == "gold_vehicles" and r.column_name == "Price")
    assert price.data_type == "double" and price.null_count == 0
    assert price.row_count == spark.sql("SELECT count(*) FROM gold_vehicles").first()[0]
    assert sorted(catalog.catalog_layers(spark, sf_small, store).collect()) == first


def test_signature_follows_a_rewritten_part(spark, tmp_path):
    path = str(tmp_path / "vehicle_listings.parquet")
    spark.range(10).repartition(3).write.parquet(path)
    before = input_signature(spark, str(tmp_path))
    assert input_signature(spark, str(tmp_path)) == before and before[1] == 3
    spark.range(11).repartition(3).write.mode("overwrite").parquet(path)
    assert input_signature(spark, str(tmp_path)) != before
