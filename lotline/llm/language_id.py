"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions and labels every position;
a document's language is the one with the highest mean probability over all
its positions. It is trained here, in numpy, by backpropagation through time
on a bounded sample of labelled text windows. Tasks label whole texts: each
text is cut into segments that run through the network side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import table

UNKNOWN = "und"
SEGMENT_BYTES = 128
SEGMENTS_AT_ONCE = 2048
HIDDEN = 8
WINDOWS_PER_LANGUAGE = 500
STEPS = 400
BATCH = 64


def _fold_case() -> np.ndarray:
    """Byte values with A-Z lowered."""
    codes = np.arange(256)
    codes[65:91] += 32
    return codes.astype(np.uint8)


FOLDED = _fold_case()


class ByteTagger:
    """Two gated recurrent layers, one per reading direction, and a softmax at every byte.

    Arrays keep the batch in the last axis. Gate activations are
    ``(tanh(x) + 1) / 2``.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {name: (random.normal(size=shape) * scale).astype(np.float32) for name, shape, scale in (
            ("byte0", (3 * hidden, 256), 0.3), ("byte1", (3 * hidden, 256), 0.3),
            ("state0", (3 * hidden, hidden), 0.3), ("state1", (3 * hidden, hidden), 0.3),
            ("out0", (len(languages), hidden), 0.1), ("out1", (len(languages), hidden), 0.1), ("bias", (len(languages), 1), 0.0))}

    def _read(self, codes: np.ndarray, direction: int, trace: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (position, state) along ``codes`` (positions x batch), forwards or backwards."""
        h, inputs, recurrent = self.hidden, self.weights[f"byte{direction}"], self.weights[f"state{direction}"]
        state = np.zeros((h, codes.shape[1]), np.float32)
        for at in range(len(codes))[::-1 if direction else 1]:
            seen, past = inputs.take(codes[at], axis=1, mode="clip"), recurrent @ state
            gates = np.tanh(seen[:2 * h] + past[:2 * h])
            gates *= 0.5
            gates += 0.5
            reset, keep = gates[:h], gates[h:]
            fresh = np.tanh(seen[2 * h:] + reset * past[2 * h:])
            if trace is not None:
                trace.append((at, state, past[2 * h:], reset, keep, fresh))
            state = fresh + keep * (state - fresh)
            yield at, state

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities at every position: positions x languages x batch."""
        logits = np.empty((len(codes), len(self.languages), codes.shape[1]), np.float32)
        for at, state in self._read(codes, 0):
            np.matmul(self.weights["out0"], state, out=logits[at])
        for at, state in self._read(codes, 1):
            logits[at] += self.weights["out1"] @ state
        return _softmax(logits + self.weights["bias"])

    def _gradients(self, codes: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all positions, each labelled with its window's language."""
        h, w = self.hidden, self.weights
        traces: tuple[list, list] = ([], [])
        states = [np.empty((len(codes), h, codes.shape[1]), np.float32) for _ in traces]
        for direction, trace in enumerate(traces):
            for at, state in self._read(codes, direction, trace):
                states[direction][at] = state
        error = _softmax(w["out0"] @ states[0] + w["out1"] @ states[1] + w["bias"])
        error[:, answers, np.arange(codes.shape[1])] -= 1
        error /= codes.size
        found = {"bias": error.sum(axis=(0, 2))[:, None]}
        for d, trace in enumerate(traces):
            found[f"out{d}"] = np.einsum("tlb,thb->lh", error, states[d], optimize=True)
            to_state = w[f"out{d}"].T @ error
            recurrent, by_state = w[f"state{d}"], np.zeros_like(w[f"state{d}"])
            by_input = np.empty((len(codes), codes.shape[1], 3 * h), np.float32)
            later = np.zeros((h, codes.shape[1]), np.float32)
            for at, before, past, reset, keep, fresh in reversed(trace):
                change = to_state[at] + later
                raw = change * (1 - keep) * (1 - fresh * fresh)
                gates = np.concatenate([raw * past * reset * (1 - reset), change * (before - fresh) * keep * (1 - keep)]) * 2
                through = np.concatenate([gates, raw * reset])
                by_state += through @ before.T
                by_input[at] = np.concatenate([gates, raw]).T
                later = change * keep + recurrent.T @ through
            found[f"state{d}"] = by_state
            found[f"byte{d}"] = np.zeros((256, 3 * h), np.float32)
            np.add.at(found[f"byte{d}"], codes.ravel(), by_input.reshape(-1, 3 * h))
            found[f"byte{d}"] = found[f"byte{d}"].T
        return found

    def train(self, codes: np.ndarray, answers: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches of windows (positions x windows)."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            batch = random.integers(0, len(answers), BATCH)
            for k, g in self._gradients(codes[:, batch], answers[batch]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                scaled = (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - step / (steps + 1)) * scaled).astype(np.float32)

    def label(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each non-empty text: the index of its language, and that language's mean probability."""
        sizes = np.array([len(t) for t in texts], np.int64)
        data = FOLDED[np.frombuffer(b"".join(texts), np.uint8)]
        begins = np.cumsum(sizes) - sizes
        counts = -(-sizes // SEGMENT_BYTES)
        owner = np.repeat(np.arange(len(texts)), counts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT_BYTES
        totals = np.zeros((len(texts), len(self.languages)))
        steps = np.arange(SEGMENT_BYTES)[:, None]
        for a in range(0, len(owner), SEGMENTS_AT_ONCE):
            who, at = owner[a:a + SEGMENTS_AT_ONCE], offset[a:a + SEGMENTS_AT_ONCE]
            # A last, shorter segment starts earlier to be full; a text shorter than a segment is read round and round.
            start = np.maximum(np.minimum(at, sizes[who] - SEGMENT_BYTES), 0)
            place = start + steps
            new = (place >= at) & (place < sizes[who])
            found = self.probabilities(data[begins[who] + place % sizes[who]])
            np.add.at(totals, who, np.einsum("tlb,tb->bl", found, new.astype(np.float32), optimize=True))
        means = totals / np.maximum(sizes, 1)[:, None]
        best = means.argmax(axis=1)
        return best, np.clip(means[np.arange(len(texts)), best], 0.0, 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Over the middle axis."""
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, windows_per_language: int = WINDOWS_PER_LANGUAGE) -> ByteTagger | None:
    """Train on ``doc_id``, ``text`` and ``lang`` rows; None if no text with letters has a language.

    About ``windows_per_language`` texts of each language give one window of
    text each, from a place that a hash picks, so no part of a text is
    preferred. Every language is learned, however rare.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], windows_per_language / row["count"]))), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - SEGMENT_BYTES, F.lit(0)) + 1)
    sample = (labelled.filter(draw < share)
              .select("lang", F.substring("text", (start + 1).cast("int"), F.lit(SEGMENT_BYTES)).cast("binary").alias("window"),
                      F.xxhash64("doc_id").alias("place"))
              .orderBy("place", "window").limit(2 * windows_per_language * len(counts)).collect())
    languages = sorted({row["lang"] for row in sample})
    if not languages:
        return None
    codes = np.stack([np.resize(FOLDED[np.frombuffer(bytes(row["window"]), np.uint8)], SEGMENT_BYTES) for row in sample], axis=1)
    tagger = ByteTagger(languages)
    tagger.train(codes, np.array([languages.index(row["lang"]) for row in sample]))
    return tagger


def identify(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``.

    Null texts and texts without letters are ``und`` with score 0, and so is
    everything when there was nothing to learn from.
    """
    schema = "doc_id long, lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            texts = batch.column("data").to_pylist()
            known = [k for k, text in enumerate(texts) if text and tagger is not None]
            if known:
                for k, language, score in zip(known, *tagger.label([texts[k] for k in known])):
                    languages[k], scores[k] = tagger.languages[language], float(score)
            yield pa.record_batch([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), lettered.alias("data")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The third whose id has a CRC-32 with remainder 1 is never learned from and
    marked ``held_out``, so accuracy can be measured on it.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(docs, train(docs.select("doc_id", "text", "lang").filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
