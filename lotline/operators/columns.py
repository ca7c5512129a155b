"""Column-level table operations: name normalisation, lineage, reordering."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str) -> str:
    """Outer white space removed and each inner space turned into ``_``; case kept."""
    return re.sub(" ", "_", name.strip())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalized_name``; two columns may not collide."""
    names = [normalized_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def add_lineage(df: DataFrame, ingested_at: _dt.datetime, source_file: str | None = None,
                id_col: str = "record_id", ts_col: str = "ingestion_timestamp",
                source_col: str = "source_file") -> DataFrame:
    """Add a unique row id, the ingest time and (when given) the source file name.

    The id is ``monotonically_increasing_id()``: unique and cheap, with no
    shuffle, but it depends on partitioning, so it is fixed by storing the
    table once rather than recomputed.
    """
    cols = {id_col: F.monotonically_increasing_id(), ts_col: F.lit(ingested_at).cast("timestamp")}
    if source_file is not None:
        cols[source_col] = F.lit(source_file)
    return df.withColumns(cols)


def columns_first(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Move ``first`` to the front, in that order; the rest keep their order."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``: text that does not fit the type becomes NULL, never an error."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def coerce_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double in one projection; blank or unparseable values become NULL."""
    return cast_columns(df, {c: "double" for c in columns})
