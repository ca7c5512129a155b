"""Group-wise imputation with a global fallback.

Group statistics are computed with ``groupBy().agg()``, which combines
partial aggregates on the map side, so a hot group (one make holding a large
share of rows) never lands whole in one task. The small per-group table is
joined back on the keys. Exact medians use Spark's ``median``, whose buffer
holds one count per distinct value, not one entry per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import attach_small


def global_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Exact median of each column over all rows, as scalar subquery columns.

    The aggregate runs once as a subquery and its value is inlined; no row
    data reaches the driver.
    """
    stats = df.agg(*[F.median(c).alias(c) for c in columns])
    return {c: stats.select(c).scalar() for c in columns}


def median_aggs(columns: Sequence[str], prefix: str = "__group_median_") -> list[Column]:
    """Exact-median aggregate columns named ``<prefix><column>``."""
    return [F.median(c).alias(prefix + c) for c in columns]


def first_present_aggs(columns: Sequence[str], order_by: Sequence[str],
                       prefix: str = "__group_first_") -> list[Column]:
    """Aggregate columns holding, per group, the value of the first row (by
    ``order_by``, NULLs first) whose value is not NULL."""
    order = [F.col(o) for o in order_by]
    return [
        F.min(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("__value"))))
        .getField("__value").alias(prefix + c)
        for c in columns
    ]


def present_or(value: Column, fill: Column, missing_if_empty: bool = True) -> Column:
    """``value`` unless it is NULL (or ''), else ``fill``."""
    present = value.isNotNull()
    if missing_if_empty:
        present = present & (value != "")
    return F.when(present, value).otherwise(fill)


def impute_group_median(df: DataFrame, columns: Mapping[str, str], keys: Sequence[str], *,
                        fit: DataFrame | None = None, global_fallback: bool = True,
                        group_flag: Mapping[str, str] | None = None) -> DataFrame:
    """Fill NULLs with the exact group median, else the global median.

    ``columns`` maps each input column to its output column. Statistics come
    from ``fit`` (default: ``df`` itself), so they can be fitted on other rows
    than those imputed. ``group_flag`` optionally maps an input column to a
    boolean output column that is true when the row's group has a value.
    """
    fit = df if fit is None else fit
    stat_names = {c: f"__group_median_{c}" for c in columns}
    stats = fit.groupBy(*keys).agg(*median_aggs(list(columns)))
    out = attach_small(df, stats, keys, "group_medians")
    fallback = global_medians(fit, list(columns)) if global_fallback else {}
    exprs = {}
    for c, target in columns.items():
        parts = [F.col(c).cast("double"), F.col(stat_names[c])]
        if global_fallback:
            parts.append(fallback[c])
        exprs[target] = F.coalesce(*parts)
    for c, flag in (group_flag or {}).items():
        exprs[flag] = F.col(stat_names[c]).isNotNull()
    return out.withColumns(exprs).drop(*stat_names.values())


def impute_group_first(df: DataFrame, columns: Mapping[str, str], keys: Sequence[str],
                       order_by: Sequence[str], *, fit: DataFrame | None = None,
                       missing_if_empty: bool = True, strategy: str = "first") -> DataFrame:
    """Fill missing values with the group's first present value in row order.

    A value is missing when NULL (or, with ``missing_if_empty``, the empty
    string). The fill is the value of the first row, by ``order_by``
    ascending with NULLs first, whose value is not NULL; it may itself be the
    empty string. There is no fallback beyond the group. The first row is
    found with ``min`` over a struct, which Spark pre-aggregates per
    partition, instead of an ordered window over the whole group.

    With ``strategy="mode"`` the fill is instead the group's most frequent
    present value, ties going to the lowest value.
    """
    fit = df if fit is None else fit
    prefix = "__group_first_"
    if strategy == "mode":
        aggs = [F.mode(F.col(c), deterministic=True).alias(prefix + c) for c in columns]
    elif strategy == "first":
        aggs = first_present_aggs(list(columns), order_by, prefix)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    # Spark sorts whole rows by group to find first rows, unless a median is taken too: then it keeps groups in memory.
    stats = fit.groupBy(*keys).agg(*aggs, F.median(F.lit(0)).alias("__in_memory"))
    out = attach_small(df, stats, keys, "group_first_values").drop("__in_memory")
    exprs = {target: present_or(F.col(c), F.col(prefix + c), missing_if_empty)
             for c, target in columns.items()}
    return out.withColumns(exprs).drop(*[prefix + c for c in columns])
