"""Edge cases of the column functions on small rows built here."""

import pytest
from pyspark.sql import functions as F

from lotline.functions import (
    cylinder_count,
    engine_displacement,
    impute_doors,
    impute_passengers,
    normalize_text,
    parse_fuel_consumption,
    parse_odometer,
    standardize_fuel_type,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_odometer(spark):
    got = one_col(spark, ["53052 km", "53,052 km", "12.5 km", "0 km", None, "N/A", "", "53052km",
                          "99999999999 km"], parse_odometer)
    assert got == [53052, 53052, 125, None, None, None, None, 53052, None]


def test_parse_fuel_consumption(spark):
    got = one_col(spark, ["12.2L/100km", "9.0L - 9.5L/100km", "2.5Le/100km", "9.0-9.5L/100km", None, ""],
                  parse_fuel_consumption)
    assert got == [12.2, 9.0, 2.51, None, None, None]


def test_standardize_fuel_type(spark):
    got = one_col(spark, ["Gas", "Gasoline Hybrid", "premium", "Electric Hybrid", " Flexible ", None, "Diesel"],
                  standardize_fuel_type)
    assert got == ["Gasoline", "Gasoline", "Premium Unleaded", "Electric", "FLEXIBLE", None, "Diesel"]


def test_normalize_text_keeps_inner_spaces(spark):
    assert one_col(spark, [" 2.0l i-4 ", "8 Speed  Automatic", None], normalize_text) == \
        ["2.0L I-4", "8 SPEED  AUTOMATIC", None]


def test_passenger_defaults(spark):
    df = spark.createDataFrame([(None, "Truck"), (float("nan"), "Coupe"), (None, None), (7.0, "Coupe"),
                                (None, "suv"), (None, "Pickup Truck")], "p double, b string")
    got = [r[0] for r in df.select(impute_passengers("p", "b")).collect()]
    assert got == [2.0, 4.0, 5.0, 7.0, 5.0, 2.0]


def test_door_values(spark):
    df = spark.createDataFrame([(None, "Coupe"), ("", "Pickup Truck"), (None, None), ("Other", "Coupe"),
                                ("2 doors", None), ("2-4", "SUV"), ("4 Door", "Sedan"), (" ", "Coupe")],
                               "d string, b string")
    got = [r[0] for r in df.select(impute_doors("d", "b")).collect()]
    assert got == [2.0, 2.0, 4.0, 4.0, 2.0, 24.0, 4.0, 4.0]


@pytest.mark.parametrize("engine,disp,cyl", [
    ("3.5L V6", 3.5, 6), ("2.0L I-4", 2.0, 4), ("2.0L 4CYL", 2.0, None), ("2.4L I4", 2.4, None),
    ("V8", None, 8), ("4 CYLINDER ENGINE", None, None), (None, None, None), ("1.7L I-4, TURBO", 1.7, 4),
])
def test_engine_features_on_upper_case_text(spark, engine, disp, cyl):
    df = spark.createDataFrame([(engine,)], "e string")
    row = df.select(engine_displacement("e"), cylinder_count("e")).first()
    assert row[0] == disp and row[1] == cyl


def test_cylinder_patterns_ignoring_case(spark):
    df = spark.createDataFrame([("2.0L 4cyl",), ("4 Cylinder Engine",)], "e string")
    assert [r[0] for r in df.select(cylinder_count("e", ignore_case=True)).collect()] == [4, 4]


def test_consumption_text_without_digits_is_missing(spark):
    assert one_col(spark, ["NaN L/100km", "."], parse_fuel_consumption) == [None, None]
