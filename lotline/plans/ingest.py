"""Raw CSV feed ingestion jobs: typed listing rows, a quarantine of malformed
lines, and a per-file account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.bronze import land_bronze
from lotline.plans.gold import write_gold
from lotline.plans.silver import write_silver
from lotline.sources.csv_feed import csv_line_audit, parse_csv_lines, rejected_csv_lines
from lotline.sources.listings import read_csv_lines
from lotline.sources.tables import LayerStore, default_store

CSV_ROWS_TABLE = "listing_csv_rows"
CSV_QUARANTINE_TABLE = "listing_csv_rejects"


def ingest_listing_csv(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Typed listing rows from the CSV feed lines; malformed lines are written to a quarantine table."""
    store = store or default_store(spark, data_dir)
    lines = read_csv_lines(spark, data_dir)
    store.write(rejected_csv_lines(lines), CSV_QUARANTINE_TABLE)
    return store.write(parse_csv_lines(lines), CSV_ROWS_TABLE)


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: lines, header lines, blank lines, typed rows and rejected lines."""
    return csv_line_audit(read_csv_lines(spark, data_dir))


def build_gold_from_csv(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Bronze, silver and gold from the CSV feed alone; returns gold.

    The layers have a store of their own, so they never replace those built
    from the listings table. "First" means first by file name and line.
    """
    if store is None:
        listings_store = default_store(spark, data_dir)
        store = LayerStore(spark, listings_store.path("from_csv"), listings_store.fmt)
    rows = ingest_listing_csv(spark, data_dir, store).withColumnRenamed("Listing_Id", "listing_id")
    return write_gold(write_silver(land_bronze(spark, data_dir, store, raw=rows), store), store)
