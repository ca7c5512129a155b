"""Stored layers: replace a table, read it back, count it.

A ``LayerStore`` keeps each named table as a folder under one root on shared
storage (the warehouse of the cluster by default). Every write goes to a new
folder inside it, and readers take the newest one that is complete. So a
table can be replaced while others read it, and a failed write changes
nothing. Every later step reads the written files, which also cuts the
lineage, so a lost executor recomputes from the stored layer rather than from
the raw feed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.session import checkpoint_root, dataset_tag


@dataclass
class LayerStore:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the rows just written."""
        writer = df.write.format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.fmt == "delta":
            writer.mode("overwrite").option("overwriteSchema", "true").save(self.path(name))
            return self.read(name)
        folder = f"{self.path(name)}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        writer.save(folder)
        return self.spark.read.format(self.fmt).load(folder)

    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table."""
        return self.spark.read.format(self.fmt).load(self.folder(name))

    def folders(self, name: str) -> list[str]:
        """Where the complete versions of a table lie, oldest first."""
        # Spark marks a finished write with a _SUCCESS file.
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def folder(self, name: str) -> str:
        """Where the newest complete version of a table lies."""
        if self.fmt == "delta":
            return self.path(name)
        found = self.folders(name)
        if not found:
            raise FileNotFoundError(f"table {name} has not been written to {self.root}")
        return found[-1]

    def append(self, df: DataFrame, name: str) -> None:
        """Add a part to table ``name``; nothing that was written before is read or rewritten."""
        self.write(df, f"{name}_added")

    def parts(self, name: str) -> list[str]:
        """Folders of the parts added since table ``name`` was last replaced. Folder names begin with the time of writing."""
        base = self.folder(name).rsplit("/", 1)[-1]
        return [folder for folder in self.folders(f"{name}_added") if folder.rsplit("/", 1)[-1] > base]

    def read_with_parts(self, name: str) -> DataFrame:
        """The rows of a table and of all parts added to it since."""
        base, parts = self.read(name), self.parts(name)
        return base.unionByName(self.spark.read.schema(base.schema).format(self.fmt).load(parts)) if parts else base

    def count(self, name: str) -> int:
        """Row count of the stored table (a metadata-assisted count, not a collect)."""
        return self.read(name).agg(F.count(F.lit(1))).first()[0]

    def verify(self, name: str, expected_rows: int | None = None) -> int:
        """Read a written table back and check its row count."""
        n = self.count(name)
        if expected_rows is not None and n != expected_rows:
            raise RuntimeError(f"table {name}: wrote {n} rows, expected {expected_rows}")
        return n

    def write_splits(self, df: DataFrame, name: str, split_col: str = "split",
                     splits: tuple[str, ...] = ("train", "test")) -> dict[str, DataFrame]:
        """Store ``<name>_<split>`` tables, each filtered from the same stored rows."""
        return {s: self.write(df.filter(F.col(split_col) == s), f"{name}_{s}") for s in splits}


def default_store(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> LayerStore:
    """A store for the layers built from one dataset folder.

    It lives under the session's warehouse, in a subfolder named after the
    dataset, so layers of different datasets never overwrite each other.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return LayerStore(spark, f"{warehouse}/lotline/{dataset_tag(data_dir)}", fmt)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later plans start from the stored files, so they
    stay small to optimise, and a lost executor recomputes from the stored
    table rather than from the raw input. Every call writes to a new folder
    of its own; nothing existing is overwritten or removed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/lotline-tables/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


#: A task keeps medians and first rows of so many groups in memory before it sorts its rows by group.
GROUPS_IN_MEMORY = 20_000
_GROUPS_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def materialize_groups(stats: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``materialize`` for medians and first rows of groups with the same ``keys``.

    Spark sorts all rows of a task once it meets more than 128 groups of such
    aggregates. Vehicles have many more, each with few values, so they are kept
    in memory up to ``GROUPS_IN_MEMORY``. The session's own setting is put back.
    Only the groups are sorted, which makes the stored table smaller and easier to broadcast.
    """
    conf = stats.sparkSession.conf
    before = conf.get(_GROUPS_SETTING)
    conf.set(_GROUPS_SETTING, max(GROUPS_IN_MEMORY, int(before)))
    try:
        return materialize(stats.sortWithinPartitions(*keys), name)
    finally:
        conf.set(_GROUPS_SETTING, before)
