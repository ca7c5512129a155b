"""Changes between table versions, joins by time on odd rows, and figures from stored summaries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lotline.operators.changes import apply_changes, table_changes
from lotline.operators.temporal import totals_as_of, totals_of_overlapping
from lotline.plans import summaries, versions
from lotline.sources.listings import read_listings
from lotline.sources.tables import LayerStore


def test_changes_compare_nulls_and_nans_as_values(spark):
    nan = float("nan")
    schema = "k string, n double, a string, b double"
    old = spark.createDataFrame([("x", 1.0, "p", nan), (None, nan, "p", None), ("gone", 1.0, "p", 1.0), ("y", None, None, 2.0)], schema)
    new = spark.createDataFrame([("x", 1.0, "p", nan), (None, nan, None, 3.0), ("come", 1.0, "p", 1.0), ("y", None, "q", 2.0)], schema)
    changes = table_changes(old, new, ["k", "n"])
    assert {(r.k, r.change, tuple(r.changed_columns)) for r in changes.collect()} == {
        (None, "update", ("a", "b")), ("gone", "delete", ()), ("come", "insert", ()), ("y", "update", ("a",))}
    updated = apply_changes(old, changes, ["k", "n"])
    assert updated.exceptAll(new).isEmpty() and new.exceptAll(updated).isEmpty()
    assert table_changes(new, new, ["k", "n"]).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_changes_lead_from_one_version_to_the_other(spark, data_root, tmp_path, folder):
    store = LayerStore(spark, str(tmp_path))
    found = versions.compare_silver_versions(spark, f"{data_root}/{folder}", store=store)
    columns = [*versions.VEHICLE_IDENTITY, *versions.VEHICLE_DETAILS]
    before, after = [LayerStore(spark, store.path(v)).read("silver_vehicles").select(*columns) for v in ("before", "after")]
    updated = apply_changes(before, store.read(versions.SILVER_CHANGES_TABLE), versions.VEHICLE_IDENTITY)
    assert updated.exceptAll(after).isEmpty() and after.exceptAll(updated).isEmpty()
    kinds = {r["change"]: r["count"] for r in found.groupBy("change").count().collect()}
    assert kinds["insert"] - kinds.get("delete", 0) == after.count() - before.count()
    assert found.filter("(change = 'update') != (size(changed_columns) > 0)").isEmpty()


def test_joins_by_time_match_a_plain_search(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(12)]
    rows = [("a", i % 7, (i * 5) % 9 + (i % 3), float(i)) for i in range(40)] + [("a", 5, 3, 1.0), (None, 1, 2, 1.0)]
    wanted = [("a", 2, 4), ("a", 2, 4), ("a", 0, 11), ("a", 9, 8), ("b", 1, 2), (None, 1, 2), ("a", 11, None)]
    at = lambda i: None if i is None else day[i]
    left = spark.createDataFrame([(k, at(f), at(e), v) for k, f, e, v in rows], "k string, f date, e date, v double")
    right = spark.createDataFrame([(k, at(f), at(e)) for k, f, e in wanted], "k string, f date, e date")
    got = {(r.k, r.f, r.e): (r.rows, r.total, r.lowest) for r in totals_of_overlapping(left, right, ["k"], "f", "e", "v").collect()}
    want = {}
    for k, f, e in set(wanted):
        hits = [v for k2, f2, e2, v in rows if k and k == k2 and e is not None and f <= e and f2 <= e2 and f2 <= e and e2 >= f]
        if hits:
            want[k, at(f), at(e)] = (len(hits), sum(hits), min(hits))
    assert got == want and len(got) == 2

    known = totals_as_of(left, right, ["k"], "f", {"v": F.sum})
    assert {(r.k, r.f): r.v for r in known.collect()} == {
        (k, at(f)): sum(v for k2, f2, _, v in rows if k2 == k and f2 <= f) or None for k, f, _ in wanted if k}


def test_summaries_stay_within_their_bounds(spark, sf_mid, tmp_path):
    listings = read_listings(spark, sf_mid).cache()
    once = summaries.rollup_market_summaries(spark, sf_mid, LayerStore(spark, str(tmp_path / "once")))
    by_quarter = summaries.MarketSummaries(LayerStore(spark, str(tmp_path / "parts")))
    by_quarter.start(listings.limit(0))
    for first, last in [("", "listings-2024-04"), ("listings-2024-04", "listings-2024-09"), ("listings-2024-09", "z")]:
        by_quarter.add(listings.filter((F.col("source_file") >= first) & (F.col("source_file") < last)))
    pdf = listings.select("Make", "Year", "Model", "Price").toPandas()
    groups = {("all", None, None): pdf}
    for level, keys in [("make", ["Make"]), ("year", ["Year"]), ("make_year", ["Make", "Year"])]:
        for key, group in pdf.groupby(keys, dropna=False):
            found = dict(zip(keys, [None if isinstance(k, float) and math.isnan(k) else k for k in key]))
            groups[level, found.get("Make"), found.get("Year")] = group
    for figures in (once, by_quarter.levels()):
        rows = figures.collect()
        assert len(rows) == len(groups)
        for r in rows:
            group = groups[r.level, r.Make, r.Year]
            prices, models = group.Price.dropna(), group.Model.nunique()
            assert (r.rows, r.priced) == (len(group), len(prices))
            assert abs(r.distinct_models - models) <= max(2, models / 10)
            for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                if len(prices) == 0:
                    assert value is None
                    continue
                assert (prices == value).any()
                assert (prices <= value).sum() >= (q - 0.01) * len(prices) and (prices >= value).sum() >= (1 - q - 0.01) * len(prices)
