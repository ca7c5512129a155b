"""Exact quantiles and medians of groups of any size.

``median`` and ``percentile`` hold one entry for each different value of a
group in one task. Here the wanted value is closed in on instead: each pass
counts a group's rows in equal ranges and goes on with the range that holds the
wanted rank, until few enough rows are left to sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.joins import join_on_keys
from lotline.sources.tables import materialize

RANGES = 1024
#: So many values of a group are sorted at once.
SORTED_ROWS = 100_000


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Column], sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """One row for each group with its number of values ``n`` and a column for each of ``ranks``.

    A rank is an expression of ``n``, 1 for the smallest value. NULL and values
    that are not finite do not count; groups without others are left out. NULL
    is a key like any other.
    """
    number = F.col(value).cast("double")
    rows = df.select(*keys, number.alias("value")).filter(F.abs("value") < float("inf"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")) for name, rank in ranks.items()]))
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    state = [*keys, "n", "name", "rank", "inside", "low", "high"]
    left = materialize(groups.withColumn("wanted", wanted).select(*keys, "n", "wanted.*", F.col("n").alias("inside"), "low", "high"), "ranks")
    many = (F.col("inside") > sorted_rows) & (F.col("low") < F.col("high"))
    inside = F.col("value").between(F.col("low"), F.col("high"))
    while not left.filter(many).isEmpty():
        # Halved, so that the distance between two numbers is always finite.
        place = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        counts = (join_on_keys(rows, left.filter(many), keys).filter(inside)
                  .groupBy(*keys, "n", "name", "rank", F.least(F.floor(place * RANGES), F.lit(RANGES - 1)).alias("range"))
                  .agg(F.count(F.lit(1)).alias("inside"), F.min("value").alias("low"), F.max("value").alias("high")))
        upwards = Window.partitionBy(*keys, "name").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
        below = F.col("up_to") - F.col("inside")
        closer = (counts.withColumn("up_to", F.sum("inside").over(upwards)).filter((below < F.col("rank")) & (F.col("rank") <= F.col("up_to")))
                  .withColumn("rank", F.col("rank") - below))
        left = materialize(left.filter(~many).select(*state).union(closer.select(*state)), "ranks")
    alike = F.col("low") == F.col("high")
    sorted_values = (join_on_keys(rows, left.filter(~alike), keys).filter(inside).groupBy(*keys, "n", "name", "rank")
                     .agg(F.sort_array(F.collect_list("value")).alias("values"))
                     .select(*keys, "n", "name", F.element_at("values", F.col("rank").cast("int")).alias("found")))
    found = left.filter(alike).select(*keys, "n", "name", F.col("low").alias("found")).union(sorted_values)
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("name") == name, F.col("found"))).alias(name) for name in ranks])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, str], sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """For each group and each of ``fractions`` (as decimal text), the smallest value that at least this share of values do not exceed."""
    ranks = {name: F.greatest(F.ceil(F.col("n") * F.lit(Decimal(share))), F.lit(1)) for name, share in fractions.items()}
    return values_at_ranks(df, keys, value, ranks, sorted_rows)


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """The ``median`` of each group: the middle value, or the mean of the two in the middle."""
    middle = {"lower": F.floor((F.col("n") + 1) / 2), "upper": F.floor(F.col("n") / 2) + 1}
    return values_at_ranks(df, keys, value, middle, sorted_rows).select(*keys, "n", ((F.col("lower") + F.col("upper")) / 2).alias("median"))
