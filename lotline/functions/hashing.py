"""Repeatable hashing that does not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_uint(text: Column) -> Column:
    """The first 8 hex digits of the lower-case MD5 of the UTF-8 text, as a bigint."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("bigint")


def unit_interval_hash(text: Column) -> Column:
    """``md5_prefix_uint(text) / 2^32``: a uniform value in [0, 1)."""
    return md5_prefix_uint(text).cast("double") / F.lit(4294967296.0)
