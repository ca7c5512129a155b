"""Finding benchmark items inside documents.

Documents are compared with each item in windows as long as the item. A window
can only be similar enough if it shares a word shingle with the item, so
windows are laid where shared shingles line up. Each gets a 64-bit SimHash.
Fingerprints are cut into one block more than the radius has bits: two of them
within the radius agree in a whole block, so a join on blocks misses none.
Candidates are then confirmed by the exact similarity of their shingles,
counted with repeats. Items too short for a shingle are found as exact runs of
words instead.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import SPACES, table
from lotline.sources.tables import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Windows of similarity 0.8 differ in 10 of 64 bits on average, with a deviation of 3: this is 5 deviations away.
RADIUS = 25
MAX_BROADCAST_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SPACES), "")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words, in order and in lower case; a shorter text is one run, none if it has no word."""
    words = words_of(text)

    def hashed(words: Column) -> Column:
        run = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda at: F.xxhash64(F.slice(words, at, size)))
        return F.when(F.size(words) > 0, run).otherwise(F.array().cast("array<bigint>"))

    # One-element transform: the word array is computed once and named.
    return F.transform(F.array(words), hashed)[0]


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: each bit that more than half of ``hashes`` have."""
    def set_bits(bits: Column, at: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, at) == 1))
        return F.when(2 * ones > F.size(hashes), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), set_bits)


def blocks(fingerprint: Column, radius: int) -> Column:
    """``radius + 1`` structs (block, bits) that share out the 64 bits."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(k).alias("block"), fingerprint.bitwiseAND(F.lit(m).cast("long")).alias("bits")) for k, m in enumerate(signed)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists: each shingle weighs as often as it occurs."""
    def count(of: Column, value: Column) -> Column:
        return F.size(F.filter(of, lambda x: x == value))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, s: total + F.least(count(a, s), count(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_items(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """One row for each document and item it contains: ``doc_id``, ``item_id``, ``first_word``, ``similarity``.

    ``first_word`` is where the most similar window starts, counted from 0;
    of equals the first. Case does not matter. Null and blank texts match
    nothing. Items that share an ``item_id``, or have none, are one item with
    several texts: each is searched for, and the best match counts.
    """
    texts = items.select("item_id", "text", F.size(words_of(F.col("text"))).alias("n_words"), F.xxhash64(F.lower("text")).alias("item_key")).filter("n_words > 0")
    texts = materialize(texts, "item-texts")
    found = (_similar(docs, texts.filter(F.col("n_words") >= SHINGLE_WORDS), min_similarity, radius)
             .union(_short(docs, texts.filter(F.col("n_words") < SHINGLE_WORDS))))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before")))
    return (found.join(texts.select("item_key", "item_id").distinct(), "item_key").groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.similarity").alias("similarity")))


def _short(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents have all words of an item in a row, for items with fewer words than a shingle."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_key long, first_word int, similarity double")
    for row in items.select("n_words").distinct().collect():
        size = row["n_words"]
        runs = docs.select("doc_id", F.posexplode(shingles(F.col("text"), size)).alias("first_word", "run"))
        wanted = items.filter(F.col("n_words") == size).select("item_key", shingles(F.col("text"), size)[0].alias("run")).distinct()
        found = found.union(runs.join(wanted, "run").groupBy("doc_id", "item_key").agg(F.min("first_word").alias("first_word"))
                            .withColumn("similarity", F.lit(1.0)))
    return found


def _similar(docs: DataFrame, items: DataFrame, min_similarity: float, radius: int) -> DataFrame:
    """Windows of documents that are similar enough to an item: ``doc_id``, ``item_key``, ``first_word``, ``similarity``."""
    items = items.groupBy("item_key").agg(F.min("text").alias("text")).select("item_key", shingles(F.col("text")).alias("item"))
    items = materialize(items.withColumn("item_bits", simhash(F.col("item"))), "items")
    anchors = items.select("item_key", F.posexplode("item").alias("offset", "shingle"))
    if anchors.count() <= MAX_BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    places = (docs.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("place", "shingle")).join(anchors, "shingle")
              .select("doc_id", "item_key", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("first_word")).distinct())
    places = materialize(places.groupBy("doc_id").agg(F.collect_list(F.struct("item_key", "first_word")).alias("places")), "places")

    sizes = items.select("item_key", F.size("item").alias("item_size"))
    windows = (docs.select("doc_id", "text").join(places, "doc_id")
               .select("doc_id", shingles(F.col("text")).alias("hashes"), "places")
               .select("doc_id", "hashes", F.explode("places").alias("at")).select("doc_id", "hashes", "at.*")
               .join(sizes, "item_key")
               .select("doc_id", "item_key", "first_word", F.slice("hashes", F.col("first_word") + 1, F.col("item_size")).alias("window")))
    windows = materialize(windows.withColumn("bits", simhash(F.col("window"))), "windows")

    index = items.select("item_key", "item_bits", F.explode(blocks(F.col("item_bits"), radius)).alias("key"))
    near = (windows.select("doc_id", "item_key", "first_word", "bits", F.explode(blocks(F.col("bits"), radius)).alias("key"))
            .join(index, ["item_key", "key"]).filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius)
            .select("doc_id", "item_key", "first_word").distinct())
    confirmed = (windows.join(near, ["doc_id", "item_key", "first_word"]).join(items.select("item_key", "item"), "item_key")
                 .withColumn("similarity", similarity(F.col("window"), F.col("item"))).filter(F.col("similarity") >= min_similarity))
    return confirmed.select("doc_id", "item_key", "first_word", "similarity")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without a doc_id stay."""
    found = materialize(find_items(docs, items).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents, by five-word shingles and a similarity of at least 0.8."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
