"""Market figures from small stored summaries, so that a new feed file never means reading the earlier ones again."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.sources.listings import read_listings
from lotline.sources.tables import LayerStore, default_store, materialize

SUMMARIES_TABLE = "market_summaries"
# Ranks are off by about 0.3 % at this size, distinct counts by about 1.6 %.
QUANTILE_SKETCH_SIZE = 1000
DISTINCT_SKETCH_BITS = 12

LEVELS = {"make_year": ["Make", "Year"], "make": ["Make"], "year": ["Year"], "all": []}


def summarise(listings: DataFrame) -> DataFrame:
    """Per make and year: rows, priced rows, and sketches of the different models and of the prices."""
    price = F.when(~F.isnan("Price"), F.col("Price"))
    return listings.withColumn("price", price).groupBy("Make", "Year").agg(
        F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced"),
        F.hll_sketch_agg("Model", DISTINCT_SKETCH_BITS).alias("models"),
        F.kll_sketch_agg_double("price", QUANTILE_SKETCH_SIZE).alias("prices"))


def combine(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries of the same ``keys`` taken together."""
    return summaries.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("priced").alias("priced"), F.hll_union_agg("models").alias("models"),
        F.kll_merge_agg_double("prices", QUANTILE_SKETCH_SIZE).alias("prices"))


def levels_of(summaries: DataFrame) -> DataFrame:
    """The figures of every level: per make and year, per make, per year and overall.

    Stored parts are first combined per make and year; the other levels are
    made from that. Quantiles are prices that occur in the group.
    """
    finest = materialize(combine(summaries, LEVELS["make_year"]), "summaries_by_make_and_year")
    has_price = F.col("priced") > 0
    quantiles = [F.when(has_price, F.kll_sketch_get_quantile_double("prices", F.lit(q))).alias(f"p{q * 100:.0f}") for q in (0.25, 0.5, 0.75)]

    def level(name: str, keys: list[str]) -> DataFrame:
        columns = [F.col(c) if c in keys else F.lit(None).cast(finest.schema[c].dataType).alias(c) for c in LEVELS["make_year"]]
        return combine(finest, keys).select(F.lit(name).alias("level"), *columns, "rows", "priced",
                                            F.hll_sketch_estimate("models").alias("distinct_models"), *quantiles)

    return reduce(DataFrame.unionByName, [level(name, keys) for name, keys in LEVELS.items()])


@dataclass
class MarketSummaries:
    """Stored summaries: those it was started with, and a part for each delivery added since."""

    store: LayerStore
    name: str = SUMMARIES_TABLE

    def start(self, listings: DataFrame) -> None:
        """Replace all summaries with those of ``listings``."""
        self.store.write(summarise(listings), self.name)

    def add(self, delivery: DataFrame) -> None:
        """Summarise new feed files; only their own rows are read. Rows count as often as they are added."""
        self.store.append(summarise(delivery), self.name)

    def levels(self) -> DataFrame:
        """Market figures of all levels from the stored summaries alone."""
        return levels_of(self.store.read_with_parts(self.name))


def rollup_market_summaries(spark: SparkSession, data_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Rows, priced rows, different models and price quartiles per make and year, per make, per year and overall.

    The summaries are started from all feed files but the newest, which is
    then added as every later file will be.
    """
    listings = read_listings(spark, data_dir)
    summaries = MarketSummaries(store or default_store(spark, data_dir))
    # A single file name, so that the filters reach the scan.
    newest = listings.agg(F.max("source_file")).first()[0] or ""
    summaries.start(listings.filter(F.col("source_file") < newest))
    summaries.add(listings.filter(F.col("source_file") >= newest))
    return summaries.levels()
