"""Exact quantiles by repeated range counts, and the price ranges built on them."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lotline.operators.quantiles import exact_medians, exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    draw = random.Random(3)
    rows = [("spread", draw.lognormvariate(0, 30)) for _ in range(3000)] + [(None, float(draw.randrange(9))) for _ in range(801)]
    rows += [("alike", 4.0)] * 500 + [("huge", x) for x in (-1.7e308, 1.7e308, 0.0, 5e-324)] + [("one", 7.5), ("none", None), ("none", math.nan), ("one", math.inf)]
    return rows, spark.createDataFrame(rows, "k string, v double").repartition(5).cache()


@pytest.mark.parametrize("sorted_rows", [1, 40, 100_000])
def test_quantiles_equal_sorted_values(values, sorted_rows):
    rows, df = values
    found = {r.k: (r.n, r.low, r.high) for r in exact_quantiles(df, ["k"], "v", {"low": "0.05", "high": "0.95"}, sorted_rows).collect()}
    want = {}
    for key in {k for k, _ in rows} - {"none"}:
        own = sorted(v for k, v in rows if k == key and v is not None and math.isfinite(v))
        want[key] = (len(own), own[-(-len(own) * 5 // 100) - 1], own[-(-len(own) * 95 // 100) - 1])
    assert found == want


def test_medians_equal_the_built_in_one(values):
    _, df = values
    df = df.filter("k IS DISTINCT FROM 'huge' AND abs(v) < double('inf')")
    found = {r.k: r.median for r in exact_medians(df, ["k"], "v", 40).collect()}
    assert found == {r.k: pytest.approx(r.m) for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
