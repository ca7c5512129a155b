"""Readers for the marketplace tables stored as Parquet in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS_TABLE = "vehicle_listings"
REQUESTS_TABLE = "scoring_requests"
SALES_TABLE = "request_sales"
CSV_LINES_TABLE = "listing_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input arrives in fewer splits.

    A source stored as one large row group is read by a single task, and
    every step before the first shuffle would run there. When the scan
    already has at least as many splits as there are cores (any input of
    real size), the frame is returned unchanged and no shuffle is added.
    Use it on scans and projections of them: counting the partitions of a
    plan that contains shuffles would run those shuffles.
    """
    cores = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_parquet_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_rows else df


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, LISTINGS_TABLE)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, REQUESTS_TABLE)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, CSV_LINES_TABLE)
