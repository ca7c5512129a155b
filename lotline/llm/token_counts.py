"""Token counts of documents, with a stored cache keyed by content and tokenizer.

Every text has a digest, and so has the tokenizer's model file. Counts known
for a pair of digests are joined from the cache; of the others each distinct
text is encoded once, and its count is appended for later runs.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import map_rows, table
from lotline.session import checkpoint_root
from lotline.sources.tables import materialize

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
CACHE = "digest string, tokenizer string, n_tokens long"


@lru_cache(maxsize=1)
def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def tokenizer_version(model: str) -> str:
    """Digest of the model file: a changed model never meets old counts."""
    with open(model, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored ``digest`` and ``n_tokens`` of one tokenizer version; empty if nothing is stored yet.

    Runs that overlap may have appended the same text twice; it comes back once.
    """
    try:
        stored = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE)
    return stored.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: str, cache: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    A null text counts as empty. That is all the normalising there is: any
    other change to a text could change its count. ``model`` is a
    sentencepiece file that every worker can open, ``cache`` a folder on
    shared storage.
    """
    spark, version = docs.sparkSession, tokenizer_version(model)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    digests = materialize(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        processor = _processor(model)
        return ((digest, version, len(processor.encode(text))) for digest, text in rows)

    misses = texts.select("digest", "text").dropDuplicates(["digest"]).join(read_cache(spark, cache, version), "digest", "left_anti")
    map_rows(misses, encode, CACHE).write.mode("append").parquet(cache)
    return (digests.join(read_cache(spark, cache, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Token counts of all documents; give a ``cache`` folder to keep counts for the next run."""
    cache = cache or f"{checkpoint_root(spark)}/lotline-tables/{uuid.uuid4().hex}/token-counts"
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), cache)
