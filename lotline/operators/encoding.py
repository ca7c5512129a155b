"""Frequency encoding fitted on one set of rows and applied to any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_frequencies(fit: DataFrame, key: str, out_col: str = "frequency") -> DataFrame:
    """Rows per key value in ``fit`` (NULL is a key value of its own)."""
    return fit.groupBy(key).agg(F.count(F.lit(1)).alias(out_col))


def frequency_encode(df: DataFrame, freq: DataFrame, key: str, out_col: str = "frequency",
                     default: int = 1) -> DataFrame:
    """Attach the fitted frequency of each row's key; unseen and NULL keys get ``default``.

    A plain equi-join: a NULL key matches nothing and takes the default. The
    frequency table (one row per distinct key) is stored and broadcast when
    its row count is within the broadcast bound.
    """
    from lotline.operators.joins import attach_small

    renamed = freq.select(F.col(key), F.col(out_col).alias("__freq"))
    out = attach_small(df, renamed, [key], "frequencies", null_safe=False)
    return out.withColumn(out_col, F.coalesce(F.col("__freq"), F.lit(default)).cast("bigint")).drop("__freq")
