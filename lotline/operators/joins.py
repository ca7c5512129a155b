"""Key joins used to attach per-group statistics back to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.sources.tables import materialize_groups

_PREFIX = "__key_"


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "left", null_safe: bool = True) -> DataFrame:
    """Join ``right`` to ``left`` on ``keys``, keeping the left key columns.

    With ``null_safe`` a NULL key matches a NULL key, so a NULL group value
    behaves like any other group. Spark plans ``<=>`` as an equi-join, so the
    join can still hash or sort on the keys. No side is forced into a
    broadcast: with adaptive execution on, Spark broadcasts the statistics
    side only after measuring it below the threshold, and otherwise runs a
    sort-merge join that splits skewed partitions.
    """
    renamed = right.withColumnsRenamed({k: _PREFIX + k for k in keys})
    if null_safe:
        cond = [F.col(k).eqNullSafe(F.col(_PREFIX + k)) for k in keys]
    else:
        cond = [F.col(k) == F.col(_PREFIX + k) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[_PREFIX + k for k in keys])


def attach_small(left: DataFrame, stats: DataFrame, keys: Sequence[str], name: str,
                 how: str = "left", null_safe: bool = True) -> DataFrame:
    """Join a per-group statistics table, stored first, to rows.

    Spark knows the size of the stored files when it plans the join. It
    broadcasts them below its threshold, and the large side is not shuffled;
    above it the join shuffles both and splits skewed key partitions.
    """
    return join_on_keys(left, materialize_groups(stats, keys, name), keys, how, null_safe)
