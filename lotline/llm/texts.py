"""Reading document tables and running code over whole texts inside tasks.

Words are maximal runs of characters other than space and the control
characters tab to carriage return. On UTF-8 bytes that is exactly what
``bytes.split()`` returns, so tasks work on bytes and never decode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
ROWS_PER_BATCH = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes; other columns are not read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("data"))


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             batch_rows: int = ROWS_PER_BATCH) -> DataFrame:
    """Run ``rows`` over each partition's rows as they stream past, tuple in and tuple out.

    Batches arrive through Arrow, limited in bytes by Spark; only one batch
    and at most ``batch_rows`` tuples waiting for output are in memory.
    """
    spark = df.sparkSession
    target = _arrow_schema(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for row in rows(_tuples(batches)):
            waiting.append(row)
            if len(waiting) >= batch_rows:
                yield _batch(waiting, target)
                waiting = []
        if waiting:
            yield _batch(waiting, target)

    return df.mapInArrow(run, schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(column.to_pylist() for column in part.columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
