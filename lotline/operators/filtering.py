"""Range rules that keep rows or set them aside with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeRule:
    """``low <= column <= high``, both bounds inclusive; NULL fails."""

    reason: str
    column: str
    low: float | int
    high: float | int

    def passes(self) -> Column:
        return F.coalesce(F.col(self.column).between(self.low, self.high), F.lit(False))


def first_failed_rule(rules: Sequence[RangeRule]) -> Column:
    """The reason of the first rule a row breaks, NULL when it passes all."""
    expr = None
    for rule in rules:
        failed = ~rule.passes()
        expr = (F.when(failed, F.lit(rule.reason)) if expr is None
                else expr.when(failed, F.lit(rule.reason)))
    return expr if expr is not None else F.lit(None).cast("string")


def filter_ranges(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Keep rows that pass every rule."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return df.filter(cond)


def range_rejects(df: DataFrame, rules: Sequence[RangeRule], reason_col: str = "reason") -> DataFrame:
    """Rows that break a rule, with the first broken rule's reason."""
    return df.withColumn(reason_col, first_failed_rule(rules)).filter(F.col(reason_col).isNotNull())


def require_any(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where every one of ``columns`` is NULL."""
    return df.filter(F.coalesce(*[F.col(c) for c in columns]).isNotNull())


def require_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with no target value."""
    return df.filter(F.col(target).isNotNull())
