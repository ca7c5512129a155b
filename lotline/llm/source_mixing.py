"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all document rates that meet
the targets, entropy balancing takes those that change the corpus least (by
relative entropy over words): rates tilted exponentially by one multiplier for
each constraint. Newton steps on the convex dual find the multipliers. Rates
are then rounded to whole copies, so that the words taken from a source stay
near its target.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.texts import WORD, map_rows, table
from lotline.sources.tables import materialize

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
NEWTON_STEPS = 60
ROUNDING_GROUP_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source``, its ``place``, ``source_size``, ``source_rows`` and ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share
    all words by them. No target exceeds ``max_copies`` times its source's
    size; what is left over is shared out again by weight until none does.
    That ends at one level of words per weight: sources whose limit per weight
    is below it get their limit. The windows below run over sources only.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    every, limit = Window.partitionBy(), F.col("source_size") * max_copies
    before = Window.orderBy("limit_per_weight", "place").rowsBetween(Window.unboundedPreceding, -1)
    weighted = (totals.withColumn("place", place)
                .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int")))
                .withColumn("limit_per_weight", limit / F.col("weight")))
    left_words = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    left_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.min(F.when(F.col("level_here") < F.col("limit_per_weight"), F.struct("limit_per_weight", "place", "level_here"))).over(every)
    return (weighted.withColumn("level_here", left_words / left_weight)
            .withColumn("level", F.coalesce(level.getField("level_here"), F.lit(0.0)))
            .select("source", "place", "source_size", "source_rows",
                    F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def tilted_rate(size: Column, target: Column, steps: int = NEWTON_STEPS) -> Column:
    """exp(multiplier) with which a source of ``size`` words yields ``target`` words.

    The dual is ``size * exp(m) - target * m``. It separates by source, so
    each source's Newton steps run where its row is.
    """
    newton = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0),
                         lambda m, _: m - (size * F.exp(m) - target) / (size * F.exp(m)))
    return F.when((size > 0) & (target > 0), F.exp(newton)).otherwise(0.0)


def _round(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows (source's place, group, doc_id, size, rate, ...), sorted: add whole copies.

    What rounding has left open is carried to the next, shorter document, so a
    group ends within half of its shortest document's words of its share.
    """
    for _, group in groupby(rows, key=lambda row: row[:2]):
        owed = 0.0
        for _, _, doc_id, size, rate, *rest in group:
            copies = int(rate + 1e-9)
            owed += max(rate - copies, 0.0) * size
            if rate > copies + 1e-9 and 2 * owed >= size > 0:
                copies += 1
                owed -= size
            yield doc_id, size, *rest, copies, copies * size


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``size`` counts words (0 for null), ``taken`` is ``copies * size``. Every
    document of a source gets the whole part of its rate; the fraction goes to
    some of them as one more copy, such that the words taken follow the target.
    That runs from long to short documents in groups of bounded length, so a
    large source is rounded by many tasks. The same input gives the same mix.
    """
    sizes = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    rates = source_targets(sizes, weights, max_copies).withColumn(
        "rate", F.least(tilted_rate(F.col("source_size"), F.col("target")), F.lit(float(max_copies))))
    rates = materialize(rates, "rates").withColumnRenamed("source", "of_source")
    group = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_rows") / ROUNDING_GROUP_ROWS))
    rated = (sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
             .select("place", group.alias("group"), "doc_id", "size", "rate", "source_size", "target")
             .repartition("place", "group").sortWithinPartitions("place", "group", F.desc("size"), "doc_id"))
    return map_rows(rated, _round, "doc_id long, size long, source_size long, target double, copies int, taken long")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, all columns kept."""
    copies = mix_sizes(docs, weights, max_copies).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("mixed_copies")))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"])).select(*(docs[c] for c in docs.columns), repeats.alias("mixed_copy")).drop("mixed_copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, sources weighing 1, 2, 3 in turn."""
    return mix_sizes(table(spark, data_dir, "documents"))
