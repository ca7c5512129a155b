"""Approximate sketches stay within their stated error bounds against exact values."""

import math

from lotline.plans import analysis
from lotline.plans.analysis_sql import APPROX_DISTINCT_MODELS_BY_MAKE_EXACT_SQL
from lotline.plans.gold_sql import FEATURES_CTE
from lotline.plans.silver_sql import PARSED_CTE

from oracle import duck


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= math.ceil((q - slack) * n) and above >= math.ceil((1 - q - slack) * n)


def test_price_quartiles_by_make(spark, odd_dir):
    con = duck(odd_dir)
    prices = {}
    for make, price in con.execute("WITH " + FEATURES_CTE + " SELECT Make, Price FROM gold").fetchall():
        prices.setdefault(make, []).append(price)
    for r in analysis.approx_price_quantiles_by_make(spark, odd_dir).collect():
        vals = prices[r.Make]
        assert r.n == len(vals) and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q, 0.01)


def test_distinct_models_by_make(spark, odd_dir):
    exact = {m: (n, d) for m, n, d in duck(odd_dir).execute(APPROX_DISTINCT_MODELS_BY_MAKE_EXACT_SQL).fetchall()}
    got = analysis.approx_distinct_models_by_make(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.Make]
        assert r.rows == n and abs(r.distinct_models - d) <= max(2, 0.1 * d)


def test_global_medians(spark, odd_dir):
    con = duck(odd_dir)
    row = analysis.approx_global_medians(spark, odd_dir).first()
    for col, name in (("km", "km"), ("p_city", "city"), ("p_highway", "highway")):
        vals = [v for (v,) in con.execute(f"WITH {PARSED_CTE} SELECT {col} FROM parsed WHERE {col} IS NOT NULL").fetchall()]
        assert row[f"n_{name}"] == len(vals)
        v = row[f"median_{name}"]
        n = len(vals)
        assert v in vals
        assert sum(1 for x in vals if x <= v) >= math.ceil(0.499 * n) and sum(1 for x in vals if x >= v) >= math.ceil(0.499 * n)
