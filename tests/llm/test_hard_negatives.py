"""Mined negatives against a brute-force search over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm import hard_negatives
from lotline.llm.texts import table


def brute_force(rows, every):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, vector in {i: r for r in rows for i in [r[0]] if i % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows)
        positives = [(i, -s) for s, i, other in scored if other == label and i != anchor][:5]
        for positive, score in positives:
            fitting = [(i, -s) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score][:5]
            yield from ((anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(fitting, 1))


def mined(df, every, **sizes):
    rows = df.withColumn("embedding", hard_negatives.in_steps(F.col("embedding"), 256))
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % every == 0, **sizes).collect()))


@pytest.mark.parametrize("sizes", [{}, {"anchors_per_block": 3, "rows_per_block": 17}])
def test_negatives_match_a_full_search(spark, sizes):
    # Made-up vectors around a few centres, with ties, a common vector, and rows that take no part.
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (4, 8))
    rows = [(k, int(rng.integers(3)), (centres[k % 4] + rng.normal(0, 0.05, 8)).tolist()) for k in range(400)]
    rows += [(1000 + k, k % 3, centres[0].tolist()) for k in range(60)]
    rows += [(2000, None, centres[0].tolist()), (2001, 1, None), (2002, 1, [1.0, None] + [0.0] * 6),
             (2010, 1, [math.nan] * 8), (2020, 1, [math.inf] * 8), (2030, 9, [0.0] * 8), (2040, 1, (-centres[1]).tolist())]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, part string").repartition(4)
    expected = sorted(brute_force(rows, 10))
    assert len(expected) > 500 and mined(df, 10, **sizes) == expected


def test_stored_embeddings(spark, odd_dir):
    df = table(spark, odd_dir, "embeddings").dropDuplicates(["vec_id"]).cache()
    assert mined(df, 20) == sorted(brute_force(list(map(tuple, df.select("vec_id", "label", "embedding").collect())), 20))
    df.unpersist()


def test_no_rows_and_no_anchors(spark):
    one = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert mined(one, 10) == [] and mined(one.limit(0), 10) == []


def test_bounds_pass_over_far_rows():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 3, (30, 6)) + 300)
    order, parents, lengths = hard_negatives.spanning_tree(vectors)
    anchors = hard_negatives.Block(np.arange(30), np.zeros(30, int), vectors[order])
    rows = hard_negatives.Block(np.arange(500), np.ones(500, int), np.floor(rng.normal(0, 200, (500, 6))))
    exact = anchors.vectors @ rows.vectors.T
    low, high = np.full(30, 100_000.0), np.full(30, 120_000.0)
    scored = 0
    for k, (places, scores) in enumerate(hard_negatives.scores_in_range(anchors, parents, lengths, low, high, rows)):
        assert set(np.flatnonzero((exact[k] >= low[k]) & (exact[k] <= high[k]))) <= set(places)
        assert (scores == exact[k][places]).all()
        scored += len(places)
    assert scored < 0.4 * exact.size
