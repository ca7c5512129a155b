"""Properties of the generic operators on small rows built here."""

import math

import numpy as np

from lotline.operators import imputation
from lotline.operators.dedup import first_per_key
from lotline.operators.filtering import RangeRule, filter_ranges, range_rejects
from lotline.operators.imputation import impute_group_first, impute_group_median
from lotline.operators.joins import attach_small
from lotline.operators.statistics import box_stats, equal_width_histograms, pearson_pairs
from lotline.sources import tables


def test_group_median_with_global_fallback(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "a", 20), (3, "a", None), (4, "b", 100), (5, "c", None)],
                               "id int, g string, v int")
    out = impute_group_median(df, {"v": "v_filled"}, ["g"]).orderBy("id")
    assert [r.v_filled for r in out.collect()] == [10.0, 20.0, 15.0, 100.0, 20.0]


def test_group_median_null_key_is_a_group(spark):
    df = spark.createDataFrame([(1, None, 4), (2, None, None), (3, "x", 100)], "id int, g string, v int")
    out = impute_group_median(df, {"v": "f"}, ["g"]).orderBy("id")
    assert [r.f for r in out.collect()] == [4.0, 4.0, 100.0]


def test_first_present_value_in_row_order(spark):
    df = spark.createDataFrame([(1, "g", "A"), (2, "g", "B"), (3, "g", "B"), (4, "g", None), (5, "h", None),
                                (0, "k", ""), (6, "k", None)], "id int, g string, v string")
    out = impute_group_first(df, {"v": "f"}, ["g"], ["id"]).orderBy("id")
    got = {r.id: r.f for r in out.collect()}
    assert got[4] == "A" and got[5] is None and got[6] == "" and got[0] == ""


def test_range_rules_split_rows_exactly(spark):
    rules = [RangeRule("year", "y", 1990, 2026), RangeRule("price", "p", 1000, 1_000_000)]
    df = spark.createDataFrame([(1990, 1000.0), (2026, 1e6), (1989, 5000.0), (2027, 5000.0), (2000, 999.0),
                                (2000, None), (None, 5000.0)], "y int, p double")
    kept = filter_ranges(df, rules).count()
    rejects = range_rejects(df, rules).orderBy("y").collect()
    assert kept == 2 and kept + len(rejects) == df.count()
    assert sorted(r.reason for r in rejects) == ["price", "price", "year", "year", "year"]


def test_dedup_keeps_first_and_is_idempotent(spark):
    df = spark.createDataFrame([(2, "a", None, "red"), (1, "a", None, "blue"), (3, "b", "x", "red")],
                               "id int, k1 string, k2 string, colour string")
    once = first_per_key(df, ["k1", "k2"], ["id"])
    twice = first_per_key(once, ["k1", "k2"], ["id"])
    rows = sorted((r.id, r.colour) for r in once.collect())
    assert rows == [(1, "blue"), (3, "red")]
    assert sorted(twice.collect()) == sorted(once.collect())


def test_histogram_counts_sum_and_keep_empty_bins(spark):
    vals = [0.0, 1.0, 1.0, 9.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = equal_width_histograms(df, {"x": 5}).orderBy("bin").collect()
    assert [r["count"] for r in h] == [3, 0, 0, 0, 2]
    assert h[-1].bin_high == 10.0 and sum(r["count"] for r in h) == 5


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = equal_width_histograms(df, {"x": 4}).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 0, 0, 0]


def test_pearson_guards_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, float("nan")), (4.0, 5.0, 8.0)],
                               "x double, c double, y double")
    got = {(r.x, r.y): (r.n, r.r) for r in pearson_pairs(df, [("x", "c"), ("x", "y")]).collect()}
    assert got[("x", "c")] == (4, None)
    n, r = got[("x", "y")]
    assert n == 3 and math.isclose(r, np.corrcoef([1, 2, 4], [2, 4, 8])[0, 1])


def test_box_stats_against_numpy(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.normal(100, 10, 200).round(1)) + [500.0, -300.0]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "k string, v double")
    row = box_stats(df, "k", "v").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert math.isclose(row.q1, q1) and math.isclose(row.median, med) and math.isclose(row.q3, q3)
    assert row.whisker_low == min(inside) and row.whisker_high == max(inside)
    assert row.outliers == len(vals) - len(inside) and row.n == len(vals)


def test_mode_strategy_prefers_frequent_then_lowest(spark):
    df = spark.createDataFrame([(1, "g", "A"), (2, "g", "B"), (3, "g", "B"), (4, "g", None),
                                (5, "h", "Y"), (6, "h", "X"), (7, "h", None)], "id int, g string, v string")
    out = impute_group_first(df, {"v": "f"}, ["g"], ["id"], strategy="mode")
    got = {r.id: r.f for r in out.collect()}
    assert got[4] == "B" and got[7] == "X"


def test_first_values_of_groups_are_found_without_sorting_rows(spark, monkeypatch):
    rows, plans = spark.range(1000).selectExpr("id % 300 AS k", "id AS at", "CASE WHEN id >= 300 THEN string(id) END AS v"), []

    def attach(df, stats, keys, name):
        plans.append(stats._jdf.queryExecution().executedPlan().toString())
        return attach_small(df, stats, keys, name)

    monkeypatch.setattr(imputation, "attach_small", attach)
    filled = imputation.impute_group_first(rows, {"v": "filled"}, ["k"], ["at"])
    assert filled.columns == ["k", "at", "v", "filled"]
    assert all(r["filled"] == str(r["at"] if r["at"] >= 300 else r["at"] + 300) for r in filled.collect())
    assert "ObjectHashAggregate" in plans[0] and "SortAggregate" not in plans[0]


def test_groups_stay_in_memory_while_their_statistics_are_stored(spark, monkeypatch):
    setting, seen = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", []
    before = spark.conf.get(setting)
    monkeypatch.setattr(tables, "materialize", lambda df, name: seen.append(int(df.sparkSession.conf.get(setting))))
    tables.materialize_groups(spark.range(1), ["id"], "groups")
    assert seen == [tables.GROUPS_IN_MEMORY] and spark.conf.get(setting) == before
