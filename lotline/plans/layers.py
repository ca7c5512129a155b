"""Silver and gold computed once per dataset and session, as stored tables.

Analysis jobs all start from the gold layer. Rather than rebuilding the
whole cleaning plan inside every query (and every scalar subquery of it),
the layers are materialised once under the shared checkpoint folder and
reused while the input files are unchanged.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.sources.listings import LISTINGS_TABLE, read_listings, spread, table_path
from lotline.sources.tables import materialize

_lock = threading.Lock()
_stored: dict[tuple, DataFrame] = {}


def input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Path, number of parts and a digest of each part's name, size and modification time.

    Spark lists the files, so this works on every file system it can read, and
    a part that is rewritten in place changes the result. No content is read.
    """
    path = table_path(data_dir, LISTINGS_TABLE)
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return (path, *parts.agg(F.count(F.lit(1)), digest).first())


def _layer(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, name, input_signature(spark, data_dir))
    with _lock:
        stored = _stored.get(key)
    if stored is None:
        stored = materialize(build(), name)
        with _lock:
            _stored[key] = stored
    return spread(stored)


_statistics: dict[tuple, tuple] = {}


def listing_statistics(spark: SparkSession, data_dir: str) -> tuple:
    """The silver imputation statistics of a dataset's listings, fitted (and stored) once per session."""
    from lotline.plans.silver import parse_fields, silver_statistics

    key = (spark.sparkContext.applicationId, input_signature(spark, data_dir))
    with _lock:
        hit = _statistics.get(key)
    if hit is not None:
        return hit
    stats = silver_statistics(parse_fields(read_listings(spark, data_dir)))
    with _lock:
        _statistics[key] = stats
    return stats


def dedup_groups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-filtered, deduplicated rows with the count of input rows behind each, stored once."""
    from lotline.plans.bronze import bronze_from
    from lotline.plans.silver import dedup_groups, processing_time

    return _layer(spark, data_dir, "dedup_groups",
                  lambda: dedup_groups(bronze_from(read_listings(spark, data_dir), processing_time()),
                                       stats=listing_statistics(spark, data_dir)))


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows of ``data_dir``'s listings, stored once (projected from the stored dedup groups)."""
    from lotline.operators.filtering import require_any
    from lotline.plans.silver import project_silver, processing_time

    def build():
        groups = dedup_groups_table(spark, data_dir)
        return project_silver(require_any(groups, ["city_imputed", "highway_imputed"]), processing_time())

    return _layer(spark, data_dir, "silver", build)


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold rows of ``data_dir``'s listings, stored once."""
    from lotline.plans.gold import gold_from

    return _layer(spark, data_dir, "gold", lambda: gold_from(silver_table(spark, data_dir)))
