"""Parsing and standardising of scraped listing text.

Bad input never raises: every cast is a ``try_cast``, so text that is not a
number becomes NULL even with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered fuel rules: the first keyword found in the upper-cased text wins.
# GAS is tested before HYBRID and ELECTRIC, so "Gasoline Hybrid" is Gasoline.
DEFAULT_FUEL_RULES: tuple[tuple[str, str], ...] = (
    ("GASOLINE", "Gasoline"),
    ("GAS", "Gasoline"),
    ("PREMIUM", "Premium Unleaded"),
    ("DIESEL", "Diesel"),
    ("ELECTRIC", "Electric"),
    ("HYBRID", "Hybrid"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """The text with every character that is not 0-9 deleted."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def parse_odometer(c: Column | str) -> Column:
    """Odometer text to an int: all non-digits deleted.

    ``'53,052 km'`` and ``'53052km'`` give 53052 and ``'12.5 km'`` gives 125.
    Empty text, zero and values above the int range give NULL; a zero
    reading is treated as missing so that it is imputed later.
    """
    km = digits_only(c).try_cast("int")
    return F.when(km != 0, km)


def strip_consumption_text(c: Column | str) -> Column:
    """Consumption text reduced to digits and dots.

    ``'L/100km'`` is deleted, then ``' - '`` and everything after it (a range
    keeps its first value), then every character but digits and ``'.'``.
    """
    s = F.regexp_replace(_col(c), "L/100km", "")
    s = F.regexp_replace(s, " - .*", "")
    return F.regexp_replace(s, r"[^0-9.]", "")


def parse_fuel_consumption(c: Column | str) -> Column:
    """Consumption text such as ``'9.0L - 9.5L/100km'`` to a double (9.0).

    ``'2.5Le/100km'`` gives 2.51 and ``'9.0-9.5L/100km'`` gives NULL: the
    rule keeps only digits and dots, and the result must be one number.
    """
    return strip_consumption_text(c).try_cast("double")


def standardize_fuel_type(c: Column | str,
                          rules: Sequence[tuple[str, str]] = DEFAULT_FUEL_RULES) -> Column:
    """Map fuel text to a standard name by the first matching keyword rule.

    Text matching no rule becomes its trimmed upper-cased self; NULL stays NULL.
    """
    up = F.upper(_col(c))
    expr = None
    for keyword, value in rules:
        cond = up.contains(keyword)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = F.trim(up)
    return fallback if expr is None else expr.otherwise(fallback)


def normalize_text(c: Column | str) -> Column:
    """Upper-case and trim outer spaces; inner spaces stay."""
    return F.trim(F.upper(_col(c)))
