"""Vehicle-specific derived values and body-type defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.parsing import _col, digits_only

# Seat defaults by body-type keyword, tested in this order; anything else seats 5.
PASSENGER_DEFAULTS: tuple[tuple[str, float], ...] = (("SUV", 5.0), ("TRUCK", 2.0), ("COUPE", 4.0))
DEFAULT_PASSENGERS = 5.0

# Door defaults: 2 for coupes and trucks, else 4.
TWO_DOOR_BODY_KEYWORDS: tuple[str, ...] = ("COUPE", "TRUCK")

# Engine patterns: displacement, and cylinder patterns tried in order.
DISPLACEMENT_PATTERN = r"(\d+\.?\d*)\s*L"
CYLINDER_PATTERNS: tuple[str, ...] = (r"(\d+)\s*cyl", r"V(\d+)", r"I-(\d+)", r"(\d+)\s*Cylinder")


def impute_passengers(passengers: Column | str, body_type: Column | str) -> Column:
    """Seats, or a body-type default when NULL or NaN (SUV 5, truck 2, coupe 4, else 5)."""
    p = _col(passengers)
    body = F.upper(_col(body_type))
    default = None
    for keyword, seats in PASSENGER_DEFAULTS:
        cond = F.coalesce(body.contains(keyword), F.lit(False))
        default = F.when(cond, F.lit(seats)) if default is None else default.when(cond, F.lit(seats))
    default = default.otherwise(F.lit(DEFAULT_PASSENGERS))
    return F.when(p.isNull() | F.isnan(p), default).otherwise(p)


def impute_doors(doors: Column | str, body_type: Column | str) -> Column:
    """Door text to a number.

    NULL or empty text takes 2 for coupes and trucks, else 4. Text holding a
    digit keeps all its digits joined (``'2-4'`` gives 24). Other text gives 4.
    """
    d = _col(doors)
    body = F.upper(_col(body_type))
    two_door = F.lit(False)
    for keyword in TWO_DOOR_BODY_KEYWORDS:
        two_door = two_door | F.coalesce(body.contains(keyword), F.lit(False))
    digits = digits_only(d)
    return (F.when(d.isNull() | (d == ""), F.when(two_door, F.lit(2.0)).otherwise(F.lit(4.0)))
            .when(digits != "", digits.try_cast("double"))
            .otherwise(F.lit(4.0)))


def vehicle_age(year: Column | str, as_of_year: int) -> Column:
    """Years since the model year; a next-year model gives -1."""
    return F.lit(as_of_year) - _col(year)


def avg_fuel_efficiency(city: Column | str, highway: Column | str) -> Column:
    """Unweighted mean of city and highway consumption; NULL if either is NULL."""
    return (_col(city) + _col(highway)) / F.lit(2.0)


def price_per_km(price: Column | str, km: Column | str) -> Column:
    """Price per kilometre when the odometer is positive, else NULL.

    It contains the target, so it is never a model input.
    """
    k = _col(km)
    return F.when(k > 0, _col(price) / k)


def engine_displacement(engine: Column | str) -> Column:
    """Litres from the first ``<number>L`` in the engine text, else NULL."""
    e = _col(engine)
    return F.regexp_extract(e, DISPLACEMENT_PATTERN, 1).try_cast("double")


def cylinder_count(engine: Column | str, ignore_case: bool = False) -> Column:
    """Cylinders from the first pattern that matches: ``4cyl``, ``V6``, ``I-4``, ``4 Cylinder``.

    Matching is case-sensitive by default, so on upper-cased engine text
    only ``V`` and ``I-`` forms are found; ``ignore_case`` enables the others.
    """
    e = _col(engine)
    flag = "(?i)" if ignore_case else ""
    expr = None
    for p in CYLINDER_PATTERNS:
        pattern = flag + p
        value = F.regexp_extract(e, pattern, 1).try_cast("int")
        expr = F.when(e.rlike(pattern), value) if expr is None else expr.when(e.rlike(pattern), value)
    return expr


def log_frequency(freq: Column | str) -> Column:
    """Natural log of one plus the frequency."""
    return F.log1p(_col(freq).cast("double"))
