"""Joins by time: what was known at a moment, and what overlapped a period.

Both work on days. Rows are summed by key and day before they meet, so a key
holds one row for each of its days, however common it is, and no two sides of
a common key are ever paired row by row. NULL keys match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Combine = Callable[[str], Column]


def totals_as_of(changes: DataFrame, moments: DataFrame, keys: Sequence[str], day: str,
                 totals: Mapping[str, Combine]) -> DataFrame:
    """For each distinct key and day of ``moments``, the totals of all ``changes`` up to and including that day.

    ``totals`` names columns of ``changes`` with the aggregate that combines
    them; it must give the same from partial results (sum, min, max). Without
    changes the totals are NULL.
    """
    by_day = changes.dropna(subset=[*keys, day]).groupBy(*keys, day).agg(*[f(c).alias(c) for c, f in totals.items()])
    wanted = moments.dropna(subset=[*keys, day]).select(*keys, day).distinct().withColumn("wanted", F.lit(True))
    # Ordered by day alone, the frame takes in all rows of the same day.
    so_far = Window.partitionBy(*keys).orderBy(day)
    both = by_day.unionByName(wanted, allowMissingColumns=True)
    return both.select(*keys, day, "wanted", *[f(c).over(so_far).alias(c) for c, f in totals.items()]).filter("wanted").drop("wanted")


def totals_of_overlapping(rows: DataFrame, periods: DataFrame, keys: Sequence[str], first: str, last: str,
                          value: str) -> DataFrame:
    """For each distinct key and period of ``periods``, the ``rows`` of that key whose own period shares a day with it.

    Both sides have the columns ``first`` and ``last``, days that belong to
    the period. Returned are the number of rows and the sum and minimum of
    ``value`` (``rows``, ``total``, ``lowest``); periods without any row are
    left out, and so are those that end before they begin or have no end.

    Rows are counted on the first day of a period if they are there already,
    and on a later day only if they begin on it, so each counts once.
    """
    def days(df: DataFrame) -> DataFrame:
        # A comparison with NULL is not true, so open periods go as well.
        return df.filter(F.col(first) <= F.col(last)).withColumn("day", F.explode(F.sequence(first, last)))

    alike = rows.groupBy(*keys, first, last).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"), F.min(value).alias("lowest"))
    begins = F.col("day") == F.col(first)
    by_day = days(alike).groupBy(*keys, "day").agg(
        F.sum("rows").alias("present"), F.sum("total").alias("present_total"), F.min("lowest").alias("lowest"),
        F.sum(F.when(begins, F.col("rows")).otherwise(0)).alias("new"), F.sum(F.when(begins, F.col("total")).otherwise(0.0)).alias("new_total"))
    found = days(periods.select(*keys, first, last).distinct()).join(by_day, [*keys, "day"])
    return found.groupBy(*keys, first, last).agg(
        F.sum(F.when(begins, F.col("present")).otherwise(F.col("new"))).alias("rows"),
        F.sum(F.when(begins, F.col("present_total")).otherwise(F.col("new_total"))).alias("total"),
        F.min("lowest").alias("lowest"))
