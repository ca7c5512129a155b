"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Scores are inner products with an anchor. Anchors are taken in blocks, and
each block is joined by its minimum spanning tree. A row's score at an anchor
differs from its score at the parent anchor by at most the length of the edge
times the length of the row's vector. So a row whose bounds miss the range of
scores that an anchor asks for is passed over; only the others are scored.

Rows are packed into blocks of vectors too, and every block of anchors meets
every block of rows. Tasks keep the best few rows for each anchor, so what is
shuffled afterwards grows with the number of tasks, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.texts import map_rows
from lotline.sources.tables import materialize

ANCHORS_PER_BLOCK = 1024
ROWS_PER_BLOCK = 4096
SLICES = 16
POSITIVES = NEGATIVES = 5
#: Scores of negatives lie between 80 % and 100 % of the positive's score.
LOWEST_PERCENT = 80

PACKED = "ids binary, labels binary, width int, vectors binary"


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` (doubles) of the rows without a null or a component that is not finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("embedding"))


def in_steps(vector: Column, steps: int) -> Column:
    """Each component as a whole number of steps of ``1 / steps``, rounded down, so that scores are exact.

    Components that are not finite stay as they are.
    """
    def whole(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * steps).cast("double"))

    return F.transform(vector, whole)


@dataclass
class Block:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Block:
        """A block of rows (id, label, vector); shorter vectors are filled up with zeros."""
        ids, labels, vectors = zip(*rows)
        matrix = np.zeros((len(rows), max(map(len, vectors))))
        for k, vector in enumerate(vectors):
            matrix[k, :len(vector)] = vector
        return cls(np.array(ids, np.int64), np.array(labels, np.int64), matrix)

    def pack(self) -> tuple[bytes, bytes, int, bytes]:
        return self.ids.tobytes(), self.labels.tobytes(), self.vectors.shape[1], self.vectors.tobytes()

    @classmethod
    def unpack(cls, ids: bytes, labels: bytes, width: int, vectors: bytes) -> Block:
        numbers = np.frombuffer(ids, np.int64)
        return cls(numbers, np.frombuffer(labels, np.int64), np.frombuffer(vectors).reshape(len(numbers), width))

    def scores(self, vector: np.ndarray, among: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Inner products with ``vector``, as exact integers."""
        width = min(len(vector), self.vectors.shape[1])
        rows, vector = self.vectors[among, :width], vector[:width]
        # Sums of whole numbers are exact in doubles below 2^53.
        if rows.size and np.abs(rows).max() * np.abs(vector).sum() >= 2.0 ** 53:
            return rows.astype(np.int64) @ vector.astype(np.int64)
        return (rows @ vector).astype(np.int64)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree: vectors in an order with parents first, each one's parent place in it, and edge lengths."""
    distance, nearest = np.full(len(vectors), np.inf), np.zeros(len(vectors), int)
    distance[0], left = 0.0, np.ones(len(vectors), bool)
    order, place, parents, lengths = [], np.zeros(len(vectors), int), [], []
    for k in range(len(vectors)):
        at = int(np.argmin(np.where(left, distance, np.inf)))
        order.append(at)
        parents.append(place[nearest[at]])
        lengths.append(distance[at])
        left[at], place[at] = False, k
        away = np.linalg.norm(vectors - vectors[at], axis=1)
        closer = left & (away < distance)
        distance[closer], nearest[closer] = away[closer], at
    return np.array(order), np.array(parents), np.array(lengths)


def scores_in_range(anchors: Block, parents: np.ndarray, lengths: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
                    rows: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor in tree order, (places, scores) of all rows that score from ``lowest`` to ``highest``, and of some others."""
    norms = np.linalg.norm(rows.vectors, axis=1)
    least, most = np.empty((2, len(anchors.ids), len(norms)))
    for k, vector in enumerate(anchors.vectors):
        if k:
            # The relative term covers rounding in the bounds themselves.
            reach = norms * (lengths[k] + 1e-9 * np.linalg.norm(vector)) + 1e-6
            least[k], most[k] = least[parents[k]] - reach, most[parents[k]] + reach
            places = np.flatnonzero((least[k] <= highest[k]) & (most[k] >= lowest[k]))
        else:
            places = np.arange(len(norms))
        scores = rows.scores(vector, places)
        least[k, places] = most[k, places] = scores
        yield places, scores


def _best_first(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def _row_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` packed into blocks of up to ``size``, dealt over ``SLICES`` slices."""
    def pack(items: Iterator[tuple]) -> Iterator[tuple]:
        waiting: list[tuple] = []
        for item in items:
            waiting.append(item)
            if len(waiting) == size:
                yield int(waiting[0][0] % SLICES), *Block.of(waiting).pack()
                waiting = []
        if waiting:
            yield int(waiting[0][0] % SLICES), *Block.of(waiting).pack()

    return map_rows(rows, pack, f"slice int, {PACKED}", batch_rows=1)


def _anchor_blocks(anchors: DataFrame, size: int) -> DataFrame:
    """Anchors (vec_id, label, embedding, wanted) packed into blocks of about ``size``, in tree order.

    ``wanted`` are the scores of an anchor's positives, best first.
    """
    def pack(items: Iterator[tuple]) -> Iterator[tuple]:
        for part, rows in groupby(items, key=lambda row: row[0]):
            rows = list(rows)
            block = Block.of([row[1:4] for row in rows])
            order, parents, lengths = spanning_tree(block.vectors)
            ordered = Block(block.ids[order], block.labels[order], block.vectors[order])
            yield part, *ordered.pack(), parents.tobytes(), lengths.tobytes(), [rows[k][4] for k in order]

    parts = -(-anchors.count() // size) or 1
    dealt = anchors.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), "*")
    packed = map_rows(dealt.repartition("part").sortWithinPartitions("part", "vec_id"), pack,
                      "part int, anchor_ids binary, anchor_labels binary, anchor_width int, anchor_vectors binary, "
                      "parents binary, lengths binary, wanted array<array<long>>", batch_rows=1)
    return materialize(packed, "anchor-blocks")


def _meet(row_blocks: DataFrame, anchor_blocks: DataFrame) -> DataFrame:
    """Every block of rows beside every block of anchors, those of one anchor block next to each other."""
    parts = (anchor_blocks.agg(F.max("part")).first()[0] or 0) + 1
    rows = row_blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    anchors = anchor_blocks.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return rows.join(anchors, ["part", "slice"]).sortWithinPartitions("part").select(
        "part", "anchor_ids", "anchor_labels", "anchor_width", "anchor_vectors", "parents", "lengths", "wanted",
        "ids", "labels", "width", "vectors")


def _scan(items: Iterator[tuple]) -> Iterator[tuple]:
    """(anchors, parents, lengths, wanted, row blocks) for each block of anchors that a task meets."""
    for _, pairs in groupby(items, key=lambda item: item[0]):
        first = next(pairs)
        anchors = Block.unpack(*first[1:5])
        blocks = (Block.unpack(*pair[8:]) for pair in chain([first], pairs))
        yield anchors, np.frombuffer(first[5], int), np.frombuffer(first[6]), first[7], blocks


def _closest(items: Iterator[tuple], count: int) -> Iterator[tuple]:
    """Each anchor's ``count`` best rows of its own label in this task."""
    for anchors, _, _, _, blocks in _scan(items):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(anchors.ids)
        for rows in blocks:
            same = {label: np.flatnonzero(rows.labels == label) for label in np.unique(anchors.labels)}
            for k, (anchor, label, vector) in enumerate(zip(anchors.ids, anchors.labels, anchors.vectors)):
                places = same[label][rows.ids[same[label]] != anchor]
                scores = np.concatenate([best[k][0], rows.scores(vector, places)])
                ids = np.concatenate([best[k][1], rows.ids[places]])
                top = _best_first(scores, ids)[:count]
                best[k] = scores[top], ids[top]
        for anchor, found in zip(anchors.ids.tolist(), best):
            yield from ((anchor, positive, score) for score, positive in zip(*map(np.ndarray.tolist, found)))


def _picks(scores: np.ndarray, positive_score: int, count: int, lowest_percent: int) -> range:
    """Places of the first ``count`` of falling ``scores`` that a positive's score allows."""
    first = int(np.searchsorted(-scores, -positive_score))
    end = int(np.searchsorted(-100 * scores, -lowest_percent * positive_score, "right"))
    return range(first, min(end, first + count))


def _hardest(items: Iterator[tuple], count: int, lowest_percent: int) -> Iterator[tuple]:
    """For each anchor and positive, the ``count`` best rows of other labels in this task that its score allows."""
    for anchors, parents, lengths, wanted, blocks in _scan(items):
        # No row can score within the range of a positive below zero.
        wanted = [[score for score in scores if score >= 0] for scores in wanted]
        highest = np.array([max(scores, default=-np.inf) for scores in wanted], float)
        lowest = np.array([min(scores, default=np.inf) for scores in wanted], float) * lowest_percent / 100
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(anchors.ids)
        for rows in blocks:
            for k, (places, scores) in enumerate(scores_in_range(anchors, parents, lengths, lowest, highest, rows)):
                fits = (rows.labels[places] != anchors.labels[k]) & (scores >= lowest[k] - 1) & (scores <= highest[k])
                if fits.any():
                    scores = np.concatenate([best[k][0], scores[fits]])
                    ids = np.concatenate([best[k][1], rows.ids[places[fits]]])
                    order = _best_first(scores, ids)
                    scores, ids = scores[order], ids[order]
                    kept = sorted({at for score in wanted[k] for at in _picks(scores, score, count, lowest_percent)})
                    best[k] = scores[kept], ids[kept]
        for anchor, positives, (scores, ids) in zip(anchors.ids.tolist(), wanted, best):
            for place, positive_score in enumerate(positives, 1):
                yield from ((anchor, place, int(ids[at]), int(scores[at]))
                            for at in _picks(scores, positive_score, count, lowest_percent))


def _first(rows: DataFrame, keys: list[str], score: str, item: str, count: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), item)
    return rows.withColumn(rank, F.row_number().over(order)).filter(F.col(rank) <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest_percent: int = LOWEST_PERCENT, anchors_per_block: int = ANCHORS_PER_BLOCK,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that are hardest to tell from the positive.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``, whose components
    must be whole numbers (see ``in_steps``); ``is_anchor`` picks the anchors.
    An anchor's positives are the ``positives`` rows of its label that score
    highest. Returned are up to ``negatives`` rows for each, ``rank`` from 1,
    whose score is at most the positive's and at least ``lowest_percent`` of
    it. Ties go to the smaller id. Rows with a null or a component that is not
    finite take no part; a row that repeats counts each time, an anchor once.
    Scores must fit 64-bit integers. Other columns are not read.
    """
    rows = usable(rows)
    anchors = (rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
               .select("vec_id", "row.label", "row.embedding"))
    row_blocks = _row_blocks(rows, rows_per_block)
    blocks = _anchor_blocks(anchors.withColumn("wanted", F.array().cast("array<long>")), anchors_per_block)
    near = map_rows(_meet(row_blocks, blocks), partial(_closest, count=positives), "anchor_id long, positive_id long, positive_score long")
    matches = materialize(_first(near, ["anchor_id"], "positive_score", "positive_id", positives, "place"), "positives")
    scores = matches.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("wanted"))
    blocks = _anchor_blocks(anchors.join(scores, anchors["vec_id"] == scores["anchor_id"]).drop("anchor_id"), anchors_per_block)
    hard = map_rows(_meet(row_blocks, blocks), partial(_hardest, count=negatives, lowest_percent=lowest_percent),
                    "anchor_id long, place int, negative_id long, negative_score long")
    return (_first(hard, ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank")
            .join(matches, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
