"""Distribution statistics computed as Spark aggregations over whole tables.

Each function returns a small DataFrame (one row per bin, pair or group):
the numbers behind histograms, correlation heatmaps and box plots, without
moving rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import join_on_keys


def _valid(c: str) -> Column:
    """Present and not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col.cast("double"))


def equal_width_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histograms of several columns, empty bins included.

    For a column with non-NULL minimum m and maximum M and B bins,
    w = (M - m) / B and v falls in bin min(B, floor((v - m) / w) + 1); all
    values fall in bin 1 when m = M. The per-column bounds are one row per
    histogrammed column, a size fixed by the arguments, so they are
    broadcast to the value rows. Counts are pre-aggregated per partition.
    """
    names = list(bins)
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(names)],
                   *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(names)])
    bounds = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(bins[c]).alias("n_bins"),
                 F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(names)
    ])).alias("b")).select("b.*")
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("n_bins"))

    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in names
    ])).alias("p")).select("p.*").filter(F.col("v").isNotNull())
    binned = values.join(F.broadcast(bounds), "column_name").withColumn(
        "bin",
        F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.col("n_bins"), (F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1).cast("int"))),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))

    all_bins = bounds.filter(F.col("lo").isNotNull()).select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("n_bins"))).alias("bin"))
    out = all_bins.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per (x, y) pair over rows where both are present and not NaN.

    Each row is expanded into one (pair, x, y) entry per pair and a single
    aggregation grouped by pair computes every correlation: a handful of
    aggregate functions rather than several per pair, pre-aggregated per
    partition (one partial row per pair). ``r`` is the population covariance
    over the product of deviations, NULL when fewer than two rows qualify or
    either side is constant there; it never raises (ANSI ``corr`` would).
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"),
                 F.when(_valid(x) & _valid(y), F.col(x).cast("double")).alias("xv"),
                 F.when(_valid(x) & _valid(y), F.col(y).cast("double")).alias("yv"))
        for i, (x, y) in enumerate(pairs)
    ]))
    long = df.select(entries.alias("e")).select("e.*")
    xv, yv = F.col("xv"), F.col("yv")
    stats = long.groupBy("i").agg(
        F.count(xv).alias("n"),
        F.try_divide(F.covar_pop(xv, yv), F.sqrt(F.var_pop(xv) * F.var_pop(yv))).alias("r"),
        (F.max(xv) > F.min(xv)).alias("vx"), (F.max(yv) > F.min(yv)).alias("vy"),
    )
    names = df.sparkSession.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)], "i int, x string, y string")
    out = F.broadcast(names).join(stats, "i", "left")
    return out.select(
        "x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("n") >= 2) & F.col("vx") & F.col("vy"), F.col("r")).alias("r"),
    ).orderBy("i").drop("i")


def lower_triangle(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs (x, y) with x earlier in ``columns`` than y."""
    return [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers at the furthest
    values within 1.5 IQR of the box, and the count of values beyond them.

    Two aggregation passes: exact quartiles per group, then whiskers and
    outliers against the group's fences. The quartile table has one row per
    group and is attached with a key join.
    """
    quart = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(value), [0.25, 0.5, 0.75]).alias("__q"),
    ).select(key, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
             F.col("__q")[2].alias("q3"))
    fences = quart.withColumns({
        "__lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "__hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    v = F.col(value)
    joined = join_on_keys(df.select(key, value), fences.select(key, "__lo", "__hi"), [key], how="inner")
    whiskers = joined.groupBy(key).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers"),
    )
    out = join_on_keys(quart, whiskers, [key], how="left")
    return out.select(key, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"))


def distribution_summary(df: DataFrame, value: str) -> DataFrame:
    """n (present values), min, max, mean and exact median of a column."""
    v = F.col(value)
    return df.agg(F.count(v).cast("bigint").alias("n"), F.min(v).cast("double").alias("min"),
                  F.max(v).cast("double").alias("max"), F.avg(v).alias("mean"),
                  F.median(v).cast("double").alias("median"))
