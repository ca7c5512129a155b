"""Quality rules: fixed limits on rule statistics, then an isolation forest over them.

Every document gets rule statistics from its whole text. Two fixed limits
reject very short and very repetitive texts. Isolation forests look at the
rest, one for each statistic: random splits cut off unusual values after few
steps, so a short mean path marks an anomaly. How short is too short is
calibrated for each statistic on labelled documents; a statistic whose odd
values do not mark low quality gets no say.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import documents, map_rows, table
from lotline.sources.tables import materialize

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SPACE_BYTES = b" \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

TREES = 100
ROWS_PER_TREE = 256
MAX_FIT_ROWS = 5_000
CLEAN_DOCUMENT_COST = 10
SCORE_BINS = 1_000

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(data: bytes | None) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a whole text; zeros for null."""
    data = data or b""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words),
            len(data.translate(None, SPACE_BYTES + CONTINUATION_BYTES)),
            len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice in the text."""
    def windows() -> Iterator[tuple]:
        return zip(*(islice(words, k, None) for k in range(WINDOW_WORDS)))

    seen = Counter(windows())
    if len(seen) == max(0, len(words) - WINDOW_WORDS + 1):
        return 0
    covered, count = 0, 0
    for start, window in enumerate(windows()):
        if seen[window] > 1:
            count += start + WINDOW_WORDS - max(covered, start)
            covered = start + WINDOW_WORDS
    return count


def base_failed(n_words, n_repeat_words):
    """Whether the fixed limits reject a text; works on numbers, arrays and columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def rates(statistics: np.ndarray) -> np.ndarray:
    """What the forests look at: each statistic but the first per word, symbols on a log scale."""
    per_word = statistics[:, 1:] / np.maximum(statistics[:, :1], 1)
    per_word[:, 1] = np.log1p(per_word[:, 1])
    return per_word


def _mean_path(n: np.ndarray | float) -> np.ndarray | float:
    """Mean path length of an unsuccessful search among ``n`` rows, the part of a path below a leaf."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Trees of random splits, each grown on a small random part of the rows."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        size = min(rows_per_tree, len(rows))
        self.depth = max(1, math.ceil(math.log2(max(size, 2))))
        self.expected = max(float(_mean_path(size)), 1.0)
        self.trees = [self._grow(rows[random.choice(len(rows), size, replace=False)], random) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Nodes as rows (feature, cut, left, right, path length); a leaf points to itself."""
        nodes: list[list[float]] = []

        def grow(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([0, 0, at, at, depth + float(_mean_path(len(part)))])
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth < self.depth and len(varied):
                feature = int(random.choice(varied))
                cut = random.uniform(low[feature], high[feature])
                left = part[:, feature] <= cut
                nodes[at][:4] = feature, cut, grow(part[left], depth + 1), grow(part[~left], depth + 1)
            return at

        grow(rows, 0)
        return np.array(nodes)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1]: 2 ** (-mean path / expected path)."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for nodes in self.trees:
            links, feature = nodes[:, 2:4].astype(int), nodes[:, 0].astype(int)
            at = np.zeros(len(rows), int)
            for _ in range(self.depth):
                at = links[at, (rows[every, feature[at]] > nodes[at, 1]).astype(int)]
            total += nodes[at, 4]
        return 2.0 ** (-total / (len(self.trees) * self.expected))


@dataclass
class QualityModel:
    """A forest for each rate, and the score from which it rejects (infinite: never)."""

    forests: list[IsolationForest]
    cuts: list[float]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.stack([f.score(r[:, None]) for f, r in zip(self.forests, rates(statistics).T)], axis=1)

    def rejects(self, statistics: np.ndarray) -> np.ndarray:
        if not self.forests:
            return np.zeros(len(statistics), bool)
        return (self.scores(statistics) >= self.cuts).any(axis=1)

    def keeps(self, text: Column) -> Column:
        """Whether a text passes the fixed limits and the forests."""
        @F.arrow_udf("boolean")
        def judge(texts: pa.Array) -> pa.Array:
            found = np.array([text_statistics(t.as_py()) for t in texts], float).reshape(-1, len(STATISTICS))
            return pa.array(~base_failed(found[:, 0], found[:, 4]) & ~self.rejects(found))

        return judge(text.cast("binary"))


def statistics_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, the rule statistics and ``base_failed`` of every document."""
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
    found = map_rows(documents(docs), lambda rows: ((i, *text_statistics(data)) for i, data in rows), schema)
    return found.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))


def fit(statistics: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Grow the forests and calibrate their cuts on labelled documents that pass the fixed limits.

    The forests grow on at most ``max_fit_rows`` labelled documents, picked by
    a hash of their id. The cuts count every labelled document: for each
    forest the cut that gains most, where a rejected low-quality document is
    worth one and a rejected good one costs ``CLEAN_DOCUMENT_COST``. Documents
    that one forest rejects no longer count for the next. Without labelled
    documents nothing but the fixed limits rejects.
    """
    quality = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = materialize(statistics.filter(~F.col("base_failed")).join(quality, "doc_id"), "labelled")
    sample = (labelled.orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(max_fit_rows)
              .select(*STATISTICS).toPandas().to_numpy(float))
    if not len(sample):
        return QualityModel([], [])
    forests = [IsolationForest(column[:, None], seed=k) for k, column in enumerate(rates(sample).T)]
    model = QualityModel(forests, [math.inf] * len(forests))
    bins = [f"bin{k}" for k in range(len(forests))]

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = pd.DataFrame((model.scores(frame[STATISTICS].to_numpy(float)) * SCORE_BINS).astype(int), columns=bins)
            yield scores.assign(good=frame["quality"].to_numpy() > 0)

    scored = materialize(labelled.mapInPandas(binned, ", ".join(f"{b} int" for b in bins) + ", good boolean"), "scores")
    open_forests = set(range(len(forests)))
    while open_forests:
        forest = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(bins[k]).alias("bin")) for k in open_forests)))
        histogram = scored.select(forest.alias("f"), "good").groupBy("f.k", "f.bin").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
        gain, k, cut = _best_cut(histogram)
        if gain <= 0:
            break
        model.cuts[k] = float(cut) / SCORE_BINS
        open_forests.remove(k)
        scored = scored.filter(F.col(bins[k]) < math.ceil(cut))
    return model


def _best_cut(histogram: pd.DataFrame) -> tuple[float, int, float]:
    """(gain, forest, cut in bins) of the best single cut; it lies midway between kept and rejected bins."""
    best = (0.0, -1, math.inf)
    for k, part in histogram.groupby("k"):
        part = part.sort_values("bin", ascending=False)
        gains = (part["bad"] - CLEAN_DOCUMENT_COST * part["good"]).cumsum().to_numpy()
        at = int(gains.argmax())
        if gains[at] > best[0]:
            lowest = part["bin"].iloc[at]
            below = part["bin"].iloc[at + 1] if at + 1 < len(part) else lowest
            best = (float(gains[at]), int(k), (lowest + below + 1) / 2)
    return best


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: rule statistics, ``base_failed`` and ``kept``.

    A null, empty or blank text has zero words and fails the fixed limits.
    ``labels`` needs ``doc_id`` and ``quality`` (0 marks a bad document);
    repeated labels of a document count once, the worst.
    """
    found = materialize(statistics_table(docs), "statistics")
    model = fit(found, labels)

    @F.pandas_udf("boolean")
    def rejected(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.rejects(np.stack([c.to_numpy(float) for c in columns], axis=1)))

    return found.withColumn("kept", ~F.col("base_failed") & ~rejected(*STATISTICS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents, calibrated on all labelled ones."""
    return quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the fixed limits or the calibrated forests reject."""
    model = fit(materialize(statistics_table(docs), "statistics"), labels)
    return docs.filter(model.keeps(docs["text"]))
