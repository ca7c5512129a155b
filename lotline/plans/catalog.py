"""The stored layers under names that SQL can query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.plans.bronze import BRONZE_TABLE
from lotline.plans.gold import GOLD_TABLE, build_gold
from lotline.plans.silver import SILVER_TABLE
from lotline.sources.tables import LayerStore, default_store

LAYER_TABLES = (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE, f"{GOLD_TABLE}_train", f"{GOLD_TABLE}_test")


def publish(store: LayerStore, name: str) -> DataFrame:
    """Point the catalog name ``name`` at the newest version of a stored table.

    The name is a view on the stored files. Replacing it takes effect at once
    and deletes nothing; a real table of the same name is left alone, with an
    error.
    """
    store.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {store.fmt}.`{store.folder(name)}`")
    return store.spark.table(name)


def describe_columns(df: DataFrame, name: str) -> DataFrame:
    """One row for each column: its place, name, type, and the rows and NULLs of the table."""
    nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(df.columns)]
    columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                        "row_count", F.col(f"nulls_{i}").alias("null_count")) for i, (c, t) in enumerate(df.dtypes)]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *nulls).select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def catalog_layers(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Build all layers, publish them by name, and describe the columns of the published tables."""
    store = store or default_store(spark, data_dir)
    build_gold(spark, data_dir, store)
    return reduce(DataFrame.unionByName, [describe_columns(publish(store, name), name) for name in LAYER_TABLES])
