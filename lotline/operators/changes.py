"""Differences between two versions of a table with unique keys, and applying them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str] | None = None) -> DataFrame:
    """One row for each key that was added, removed or has other values in ``new``.

    Columns are those of ``new``, then ``change`` (insert, update or delete)
    and ``changed_columns``, the ``compared`` columns that differ (all that
    are no key, by default), in their order; it is empty for inserts and
    deletes. Inserts and updates carry the new values, deletes the old ones.
    NULL equals NULL and NaN equals NaN, in keys too. Keys are unique in
    each version.
    """
    rest = [c for c in new.columns if c not in keys]
    compared = rest if compared is None else compared

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*rest).alias(name))

    # Grouping puts NULL and NaN keys together, which a join on equality would not.
    both = (side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
            .groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in compared]))
    change = (F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE)
              .when(F.size(differing) > 0, UPDATE))
    values = F.coalesce("new", "old")
    return (both.withColumn("change", change).filter("change IS NOT NULL")
            .select(*[F.col(c) if c in keys else values[c].alias(c) for c in new.columns], "change",
                    F.when(F.col("change") == UPDATE, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The new version of a table, from the old one and what ``table_changes`` found."""
    same_key = [F.col(f"o.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    untouched = old.alias("o").join(changes.select(*keys).alias("c"), same_key, "left_anti")
    return untouched.unionByName(changes.filter(F.col("change") != DELETE).select(*old.columns))
