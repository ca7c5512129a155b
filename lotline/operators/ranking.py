"""Ordering, ranking and top-k over result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.sources.tables import materialize


def rank_by(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
            limit: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (which must include a tie-break), optionally top-k.

    With ``limit`` Spark runs a distributed top-k (each partition keeps k
    rows, then a merge of at most k rows per partition) and numbers only
    those rows. Without it the numbering spans the whole input, so use it on
    aggregated group tables (one row per make or body type), not raw rows.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))



def number_rows(df: DataFrame, order: Sequence[Column], number_col: str = "row_number") -> DataFrame:
    """Number all rows from 0 in ``order`` without gathering them in one task.

    Rows are sorted over many partitions and stored; each partition's start
    follows from the sizes of those before it, a table of one row a partition.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    return without_gaps(materialize(placed, "numbered_rows"), "__id").withColumnRenamed("__id", number_col)


def without_gaps(df: DataFrame, id_col: str) -> DataFrame:
    """Turn ids from ``monotonically_increasing_id`` into 0..n-1, in the same order.

    ``df`` is read twice and must give the same ids both times, as stored
    tables and plain file scans do.
    """
    # An id holds the partition in its upper bits and the place within it in the lower 33.
    placed = df.withColumn("__part", F.shiftright(id_col, 33))
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    place = F.col(id_col) - F.shiftleft("__part", 33)
    return placed.join(starts, "__part").withColumn(id_col, F.col("__start") + place).drop("__part", "__start")
