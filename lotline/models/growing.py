"""Many tree models at once on one table: forests and boosted trees, for searches and for single fits.

Rows are packed into shards of bounded size, and a ``Fit`` names one model or
a part of a forest. If the table is one shard, every fit is a task of its own.
A larger table is never brought together: its values are replaced by the small
numbers of their slots once, and for each level of all trees, every shard adds
up its cells, tasks sum those of a tree over the shards, and only the chosen
splits return to the driver. Both ways give the same trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.models.trees import INF, Slots, Tree, add_up, best_splits, draws, grow
from lotline.sources.tables import materialize

ROWS_PER_SHARD = 500_000
RANGES = 64
TREES_AT_ONCE = 64
#: Cells of so many nodes of a tree are summed in one task.
NODES_AT_ONCE = 1024
SEED = 42
NO_FOLD = -1


@dataclass(frozen=True)
class Fit:
    """Trees ``first`` to ``first + trees`` of a forest or, with a ``rate``, a boosted model; rows of ``fold`` are held out."""

    depth: int
    min_leaf: int
    trees: int
    first: int = 0
    rate: float | None = None
    fold: int = NO_FOLD
    seed: int = SEED


@dataclass
class Scale:
    """What the rows outside one fold say about the numbers: means for missing ones, thresholds, and the mean label."""

    means: list[float]
    edges: list[list[float]]
    label: float
    unit: float


def feature_columns(spec) -> list[Column]:
    """The features of a row: categories as 52-bit hashes, a missing value as NaN."""
    nothing = F.lit(float("nan"))
    texts = [F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c).cast("string")).bitwiseAND(F.lit(2**52 - 1)).cast("double")).otherwise(nothing)
             for c in spec.categorical]
    return [*texts, *[F.coalesce(F.col(c).cast("double"), nothing) for c in spec.numeric]]


def feature_values(spec) -> Column:
    """The features of a row as an array."""
    return F.array(*feature_columns(spec))


def scales(rows: DataFrame, spec, folds: list[int]) -> dict[int, Scale]:
    """One ``Scale`` for each fold, from the rows outside it, in one aggregation."""
    label, aggs = F.col(spec.target).cast("double"), [F.max(F.abs(F.col(spec.target).cast("double"))).alias("largest")]
    for fold in folds:
        used = F.col("fold") != fold
        aggs.append(F.avg(F.when(used, label)).alias(f"label_{fold}"))
        for k, c in enumerate(spec.numeric):
            x = F.when(used & ~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs += [F.avg(x).alias(f"mean_{fold}_{k}"), F.percentile(x, [n / RANGES for n in range(1, RANGES)]).alias(f"edges_{fold}_{k}")]
    found = rows.agg(*aggs).first()
    numbers = range(len(spec.numeric))
    # Labels in whole units of a power of two add up exactly, in whatever order.
    unit = 2.0 ** (np.ceil(np.log2(found["largest"] or 1.0)) - 26)
    return {fold: Scale([found[f"mean_{fold}_{k}"] or 0.0 for k in numbers],
                        [sorted({*(found[f"edges_{fold}_{k}"] or [])}) for k in numbers], found[f"label_{fold}"] or 0.0, unit)
            for fold in folds}


def pack_rows(rows: DataFrame, spec, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """``rows`` (with ``fold``) in shards: one row each, its columns as binary arrays, in an order that depends on values alone."""
    values = [*spec.categorical, *spec.numeric, spec.target]
    features = [f"feature_{k}" for k in range(len(values) - 1)]
    shards = -(-rows.count() // rows_per_shard) or 1
    if shards > 1:
        # Every core has a part in each level.
        shards = max(shards, rows.sparkSession.sparkContext.defaultParallelism)

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["key", "label", "fold"], kind="stable")
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "features": [frame[features].to_numpy().tobytes()], "width": [len(features)],
                             **{c: [frame[c].to_numpy().tobytes()] for c in ("label", "key", "fold")}})

    keyed = rows.filter(F.col(spec.target).isNotNull()).select(
        *[value.alias(name) for name, value in zip(features, feature_columns(spec))], F.col(spec.target).cast("double").alias("label"),
        F.xxhash64(*values).alias("key"), F.col("fold").cast("long").alias("fold"))
    packed = keyed.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard").applyInPandas(
        pack, "shard long, features binary, width int, label binary, key binary, fold binary")
    return materialize(packed, "training-shards")


class Shard:
    """The rows of one shard as a fit sees them."""

    def __init__(self, row, scale: Scale, n_categories: int, fold: int) -> None:
        features = np.frombuffer(row.features).reshape(-1, row.width).copy()
        numbers = features[:, n_categories:]
        np.copyto(numbers, np.array(scale.means), where=np.isnan(numbers))
        held = np.frombuffer(row.fold, np.int64) == fold
        self.rows, self.label, self.key = features[~held], np.frombuffer(row.label)[~held], np.frombuffer(row.key, np.int64)[~held]
        self.held_rows, self.held_label = features[held], np.frombuffer(row.label)[held]
        self.scale, self.n_categories = scale, n_categories

    @cached_property
    def slots(self) -> Slots:
        return Slots.of(self.rows, self.n_categories, self.scale.edges)


def _left_over(label: np.ndarray, predicted: np.ndarray | float, unit: float) -> np.ndarray:
    """What the next tree has to explain, in whole units."""
    return np.round((label - predicted) / unit) * unit


def grow_alone(fit: Fit, shard: Shard) -> list[Tree]:
    """The trees of a fit whose rows all lie in one shard."""
    numbers = range(fit.first, fit.first + fit.trees)
    if fit.rate is None:
        label = _left_over(shard.label, 0.0, shard.scale.unit)
        return [grow(shard.slots, label, draws(shard.key, t, fit.seed), fit.depth, fit.min_leaf) for t in numbers]
    trees, predicted, once = [], np.full(len(shard.label), shard.scale.label), np.ones(len(shard.label))
    for _ in numbers:
        trees.append(tree := grow(shard.slots, _left_over(shard.label, predicted, shard.scale.unit), once, fit.depth, fit.min_leaf))
        predicted = predicted + fit.rate * tree.mean[tree.walk(shard.rows, [fit.depth])[0]]
    return trees


@dataclass
class Growing:
    """A tree under way: which fit and number it has, and its nodes that can still be split.

    ``coded`` is the same tree with numbers of slots as limits.
    """

    fit: int
    number: int
    tree: Tree = field(default_factory=Tree)
    coded: Tree = field(default_factory=Tree)
    opened: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator:
    return (row for frame in frames for row in frame.itertuples(index=False))


def category_values(shards: DataFrame, n_categories: int) -> list[np.ndarray]:
    """The different values of each category in all shards, in rising order."""
    def values(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(frames):
            features = np.frombuffer(row.features).reshape(-1, row.width)
            for k in range(n_categories):
                yield pd.DataFrame({"feature": k, "value": np.unique(features[:, k])})

    found = shards.select("features", "width").mapInPandas(values, "feature int, value double").distinct().toPandas()
    return [np.sort(found["value"][found["feature"] == k].to_numpy(float)) for k in range(n_categories)]


def code_shards(shards: DataFrame, tables: dict[int, Slots], scale_of: dict[int, Scale], n_categories: int) -> DataFrame:
    """Each shard once for each fold: its rows outside the fold, with every value as the number of its slot."""
    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(frames):
            for fold, table in tables.items():
                shard = Shard(row, scale_of[fold], n_categories, fold)
                highs = [table.high[table.feature == k] for k in range(row.width)]
                slots = Slots.numbered(shard.rows, n_categories, highs).slots.astype(np.min_scalar_type(len(table.feature)))
                yield pd.DataFrame({"fold": [fold], "shard": [row.shard], "slots": [slots.tobytes()], "label": [shard.label.tobytes()],
                                    "key": [shard.key.tobytes()], "predicted": [pickle.dumps({})]})

    coded = shards.mapInPandas(code, "fold long, shard long, slots binary, label binary, key binary, predicted binary")
    return materialize(coded.repartitionByRange(shards.count() * len(tables), "fold", "shard"), "coded-shards")


def _slots(row, table: Slots) -> np.ndarray:
    return np.frombuffer(row.slots, np.min_scalar_type(len(table.feature))).reshape(table.feature[-1] + 1, -1)


def _packed(key: np.ndarray, count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cells in rising order of ``key`` as they travel: steps between them and small numbers take little room once compressed."""
    return np.diff(key, prepend=0), count.astype(np.int64 if count.max(initial=0) >= 2**31 else np.int32), total


def _add_cells(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    (step, *sums), (other_step, *other_sums) = one, other
    return _packed(*add_up(np.concatenate([np.cumsum(step), np.cumsum(other_step)]), *map(np.concatenate, zip(sums, other_sums))))


def _level(coded: RDD, fits: list[Fit], growing: list[Growing], tables: dict[int, Slots], scale_of: dict[int, Scale],
           level: int) -> pd.DataFrame:
    """The best split of every open node of all trees, ``level`` steps from their roots, from cells summed over the shards.

    Cells are added up two shards at a time, so a task never holds those of all shards.
    """
    sent = coded.context.broadcast((growing, tables))

    def cells(row) -> Iterator[tuple]:
        growing, tables = sent.value
        table, scale = tables[row.fold], scale_of[row.fold]
        slots, label, key = _slots(row, table), np.frombuffer(row.label), np.frombuffer(row.key, np.int64)
        data, known = Slots(slots.T, slots, table.feature, table.low, table.high), pickle.loads(row.predicted)
        whole = _left_over(label, 0.0, scale.unit)
        for k, state in enumerate(growing):
            fit = fits[state.fit]
            if fit.fold != row.fold:
                continue
            boosted = fit.rate is not None
            weight = np.ones(len(label)) if boosted else draws(key, state.number, fit.seed)
            drawn = np.flatnonzero(weight)
            left = _left_over(label, known.get(state.fit, scale.label), scale.unit) if boosted else whole
            place = np.full(len(state.coded.mean), -1)
            place[state.opened] = np.arange(len(state.opened))
            group = place.take(state.coded.follow(slots, len(table.feature), drawn, level))
            for part in range(0, len(state.opened), NODES_AT_ONCE):
                within = (group >= part) & (group < part + NODES_AT_ONCE)
                chosen = drawn[within]
                node, slot, count, total = data.cells(chosen, group[within] - part, weight.take(chosen), left.take(chosen))
                yield (k, part), _packed(node * len(table.feature) + slot, count, total)

    def choose(found: tuple) -> pd.DataFrame:
        growing, tables = sent.value
        (k, part), (step, count, total) = found
        state = growing[k]
        fit = fits[state.fit]
        table, key = tables[fit.fold], np.cumsum(step)
        node, slot = key // len(table.feature), key % len(table.feature)
        cell, *sides = best_splits(node, table.feature[slot], table.low[slot], table.high[slot], count.astype(float), total, fit.min_leaf)
        return pd.DataFrame({"tree": k, "node": state.opened[node[cell] + part], "slot": slot[cell],
                             **dict(zip(("n_left", "n_right", "left", "right"), sides))})

    parts = sum(-(-len(state.opened) // NODES_AT_ONCE) for state in growing)
    return pd.concat(coded.flatMap(cells).reduceByKey(_add_cells, min(parts, coded.getNumPartitions())).map(choose).collect())


def grow_together(shards: DataFrame, fits: list[Fit], scale_of: dict[int, Scale], n_categories: int) -> list[list[Tree]]:
    """The trees of every fit, grown over all shards: one aggregation for each level of all trees that are under way.

    Boosted fits take turns tree by tree; what they predict so far is stored
    with the shards after each turn. Trees of forests are taken ``TREES_AT_ONCE``.
    """
    boosted = fits[0].rate is not None
    wanted = [(k, t) for k, fit in enumerate(fits) for t in range(fit.first, fit.first + fit.trees)]
    if boosted:
        turns = [[(k, t) for k, t in wanted if t == turn] for turn in sorted({t for _, t in wanted})]
    else:
        turns = [wanted[at:at + TREES_AT_ONCE] for at in range(0, len(wanted), TREES_AT_ONCE)]
    values = category_values(shards, n_categories)
    tables = {fold: Slots.numbered(np.zeros((0, n_categories + len(scale_of[fold].edges))), n_categories,
                                   values + [np.array([*edges, INF]) for edges in scale_of[fold].edges]) for fold in {fit.fold for fit in fits}}
    coded = code_shards(shards, tables, scale_of, n_categories)
    # Every level reads the same shards.
    kept = coded.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree]] = [[] for _ in fits]
    for turn in turns:
        growing = [Growing(k, t) for k, t in turn]
        for level in range(max(fits[state.fit].depth for state in growing)):
            open_trees = [s for s in growing if len(s.opened) and fits[s.fit].depth > level]
            if not open_trees:
                break
            chosen = dict(list(_level(kept, fits, open_trees, tables, scale_of, level).groupby("tree")))
            for k, state in enumerate(open_trees):
                splits, least = chosen.get(k), max(2, 2 * fits[state.fit].min_leaf)
                if splits is None:
                    state.opened = state.opened[:0]
                    continue
                splits, table = splits.sort_values("node"), tables[fits[state.fit].fold]
                node, slot, n_left, n_right, left_mean, right_mean = (splits[c].to_numpy() for c in ("node", "slot", "n_left", "n_right", "left", "right"))
                if level == 0:
                    state.tree.mean[0] = (n_left * left_mean + n_right * right_mean)[0] / (n_left + n_right)[0]
                feature, means = table.feature[slot], np.stack([left_mean, right_mean], axis=1)
                first = np.where(feature < n_categories, slot, 0)
                state.coded.split(node, feature, first, slot, means)
                left = state.tree.split(node, feature, table.low[slot], table.high[slot], means)
                state.opened = np.sort(np.concatenate([left[n_left >= least], left[n_right >= least] + 1]))
        for state in growing:
            grown[state.fit].append(state.tree)
        if boosted and turn is not turns[-1]:
            coded = materialize(_with_predictions(coded, fits, growing, tables, scale_of), "boosted-shards")
            kept.unpersist()
            kept = coded.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    kept.unpersist()
    return grown


def _with_predictions(coded: DataFrame, fits: list[Fit], growing: list[Growing], tables: dict[int, Slots], scale_of: dict[int, Scale]) -> DataFrame:
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            updated = []
            for row in frame.itertuples(index=False):
                known, table = pickle.loads(row.predicted), tables[row.fold]
                slots = _slots(row, table)
                for state in growing:
                    fit = fits[state.fit]
                    if fit.fold == row.fold:
                        before = known.get(state.fit, np.full(slots.shape[1], scale_of[row.fold].label))
                        nodes = state.coded.follow(slots, len(table.feature), np.arange(slots.shape[1]), fit.depth)
                        known[state.fit] = before + fit.rate * state.coded.mean[nodes]
                updated.append(pickle.dumps(known))
            yield frame.assign(predicted=updated)

    return coded.mapInPandas(add, coded.schema)


def run_fits(shards: DataFrame, fits: list[Fit], scale_of: dict[int, Scale], n_categories: int,
             result: Callable[[Fit, Shard, list[Tree]], Iterator[dict]], schema: str) -> DataFrame:
    """Grow all fits and return the rows that ``result`` makes of each fit's trees at each shard.

    The rows have the columns ``fit`` and ``shard`` and those of ``schema``.
    """
    def shard_of(row, fold: int) -> Shard:
        # Fits of a fold follow each other, so the last one is kept.
        if shard_of.__dict__.get("last") != (row.shard, fold):
            shard_of.last, shard_of.data = (row.shard, fold), Shard(row, scale_of[fold], n_categories, fold)
        return shard_of.data

    several = shards.count() > 1
    sent = shards.sparkSession.sparkContext.broadcast(grow_together(shards, fits, scale_of, n_categories) if several else None)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in frames for row in frame.itertuples(index=False)):
            fit, shard = fits[row.fit], shard_of(row, fits[row.fit].fold)
            trees = sent.value[row.fit] if several else grow_alone(fit, shard)
            for found in result(fit, shard, trees):
                yield pd.DataFrame([{"fit": row.fit, "shard": row.shard, **found}])

    if several:
        work = shards.withColumn("fit", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))))
    else:
        # A single shard is bounded in size, so it is sent to a task for each fit.
        numbers = shards.sparkSession.range(0, len(fits), numPartitions=len(fits)).select(F.col("id").cast("int").alias("fit"))
        work = numbers.join(F.broadcast(shards))
    return work.mapInPandas(run, f"fit int, shard long, {schema}")


@dataclass
class TreeModel:
    """A fitted forest or boosted model with the calls that ``PriceModel`` makes."""

    n_categories: int
    means: list[float]
    trees: list[Tree]
    depth: int
    base: float = 0.0
    rate: float | None = None
    features_col: str = "features"
    prediction_col: str = "prediction"

    def setFeaturesCol(self, name: str) -> TreeModel:
        self.features_col = name
        return self

    def setPredictionCol(self, name: str) -> TreeModel:
        self.prediction_col = name
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        sent = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def priced(features: pd.Series) -> pd.Series:
            return pd.Series(sent.value.prices(np.stack(features)) if len(features) else np.zeros(0))

        return df.withColumn(self.prediction_col, priced(self.features_col))

    def prices(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.copy()
        numbers = rows[:, self.n_categories:]
        np.copyto(numbers, np.array(self.means), where=np.isnan(numbers))
        total = np.zeros(len(rows))
        for tree in self.trees:
            total += tree.mean[tree.walk(rows, [self.depth])[0]]
        return total / len(self.trees) if self.rate is None else self.base + self.rate * total


def fit_trees(train: DataFrame, spec, fits: list[Fit], rows_per_shard: int = ROWS_PER_SHARD) -> TreeModel:
    """One model of the trees of all ``fits``, grown on all rows of ``train``."""
    rows = train.withColumn("fold", F.lit(0))
    scale = scales(rows, spec, [NO_FOLD])
    shards = pack_rows(rows, spec, rows_per_shard)
    if shards.count() > 1:
        trees = [tree for grown in grow_together(shards, fits, scale, len(spec.categorical)) for tree in grown]
    else:
        found = run_fits(shards, fits, scale, len(spec.categorical), lambda fit, shard, trees: iter([{"trees": pickle.dumps(trees)}]), "trees binary")
        parts = {row.fit: row.trees for row in found.collect()}
        trees = [tree for k in sorted(parts) for tree in pickle.loads(parts[k])]
    known = scale[NO_FOLD]
    return TreeModel(len(spec.categorical), known.means, trees, fits[0].depth, known.label, fits[0].rate)
