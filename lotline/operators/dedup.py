"""Deduplication that keeps a repeatable survivor per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__first_row"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  extra_aggs: Sequence = ()) -> DataFrame:
    """One row per key value: the first row by ``order_by`` (ascending, NULLs first).

    Keys compare NULL equal to NULL. The survivor is chosen with ``min`` over
    a struct of the ordering columns followed by the row, which Spark combines
    on the map side; a key held by a huge share of rows is reduced per
    partition before the shuffle, and never gathered into one group.
    ``extra_aggs`` are further aggregate columns computed per key.
    The struct leaves out the keys: they are the same in all rows of a group.
    """
    # Spark finds a column whatever the case of its name.
    order = [c if c in df.columns else next(d for d in df.columns if d.lower() == c.lower()) for c in order_by]
    fields = [c for c in dict.fromkeys([*order, *df.columns]) if c not in keys]
    # Positional field names: column names may differ only in case.
    field_of = {c: f"f{i}" for i, c in enumerate(fields)}
    ordered = [F.col(c).alias(field_of[c]) for c in fields]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*ordered or [F.lit(0)])).alias(_ROW), *extra_aggs)
    extras = [c for c in agg.columns if c not in keys and c != _ROW]
    cols = [F.col(c) if c in keys else F.col(_ROW).getField(field_of[c]).alias(c) for c in df.columns]
    return agg.select(*cols, *extras)


def duplicate_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], id_col: str,
                     survivor_col: str = "survivor_id") -> DataFrame:
    """Key values held by two or more rows, with row and distinct-id counts and the survivor's id."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.count_distinct(F.col(id_col)).alias("distinct_ids"),
        F.min(F.struct(*[F.col(c) for c in order_by], F.col(id_col).alias("__id")))
        .getField("__id").alias(survivor_col),
    )
    return agg.filter(F.col("group_rows") >= 2)
