"""Removing passages that already occurred earlier in the corpus.

A window of ``WINDOW_WORDS`` words is repeated if the same words also start
earlier, in a document of smaller id or before it in the same one. Words
covered by a repeated window are removed.

Comparing all windows would move many times the corpus. So each document
first picks short phrases such that every window holds one, the same one
wherever the window occurs. Only phrases that recur somewhere matter: each
shard of documents compiles its recurring phrases into an Aho-Corasick
automaton and streams its texts through it, which finds every place where a
repeated window can be. The windows there are compared across the corpus.

No phrase or window can dominate a shuffle, since every document that has it
also has many others.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.texts import documents, map_rows, table

WINDOW_WORDS = 20
PHRASE_WORDS = 8
SHARD_DOCUMENTS = 256

#: Odd multipliers of the rolling hashes: one for phrases and windows, one for the windows' second hash.
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def run_hashes(words: list[bytes], size: int, multiplier: int = FIRST) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return _combine(hashes, size, multiplier)


def _combine(hashes: np.ndarray, size: int, multiplier: int) -> np.ndarray:
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= np.uint64(multiplier)
        total += hashes[k:k + count]
    total ^= total >> np.uint64(32)
    return total


def pick_phrases(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first places and whether picked twice, of phrases such that each window holds one.

    Of the phrases inside a window the one with the smallest hash is picked,
    so equal windows pick equal phrases at equal places.
    """
    hashes = run_hashes(words, PHRASE_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW_WORDS - PHRASE_WORDS + 1)
    places = np.unique(inside.argmin(axis=1) + np.arange(len(inside)))
    picked, first, count = np.unique(hashes[places], return_index=True, return_counts=True)
    return picked.view(np.int64), places[first].astype(np.int32), count > 1


def _phrase_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, data) to a row (doc_id, phrase, place, twice) for each phrase picked in a text."""
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
            found = []
            for doc_id, data in zip(*(c.to_pylist() for c in batch.slice(at, SHARD_DOCUMENTS).columns)):
                words = (data or b"").split()
                if len(words) >= WINDOW_WORDS:
                    phrases = pick_phrases(words)
                    found.append((np.full(len(phrases[0]), doc_id, np.int64), *phrases))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["doc_id", "phrase", "place", "twice"])


def windows_with_phrases(texts: list[list[bytes]], places: list[list[int]]) -> Iterator[np.ndarray]:
    """For each text, the starts of its windows that hold a recurring phrase of any of the texts.

    ``places`` says where in each text such phrases were picked.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words, starts in zip(texts, places):
        for start in starts:
            automaton.add_word(_line(words[start:start + PHRASE_WORDS]))
    if not len(automaton):
        yield from (np.empty(0, np.int64) for _ in texts)
        return
    automaton.make_automaton()
    for words in texts:
        windows = len(words) - WINDOW_WORDS + 1
        if windows <= 0:
            yield np.empty(0, np.int64)
            continue
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        found = np.fromiter((end for end, _ in automaton.iter(_line(words))), np.int64)
        last_word = np.searchsorted(ends, found)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.clip(last_word - WINDOW_WORDS + 1, 0, windows), 1)
        np.add.at(change, np.clip(last_word - PHRASE_WORDS + 2, 0, windows), -1)
        yield np.flatnonzero(np.cumsum(change)[:windows])


def _line(words: list[bytes]) -> str:
    """Words with a space on either side, each byte as one character."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, data, places) to a row (window, more, doc_id, start) for each window with a recurring phrase."""
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
            shard = [row for row in zip(*(c.to_pylist() for c in batch.slice(at, SHARD_DOCUMENTS).columns)) if row[2]]
            texts = [(data or b"").split() for _, data, _ in shard]
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for (doc_id, _, _), words, starts in zip(shard, texts, windows_with_phrases(texts, [row[2] for row in shard])):
                if len(starts):
                    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                    columns[0].append(_combine(hashes, WINDOW_WORDS, FIRST)[starts].view(np.int64))
                    columns[1].append(_combine(hashes, WINDOW_WORDS, SECOND)[starts].astype(np.uint32).view(np.int32))
                    columns[2].append(np.full(len(starts), doc_id, np.int64))
                    columns[3].append(starts.astype(np.int32))
            if columns[0]:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], names=["window", "more", "doc_id", "start"])


def _keep_rest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """From (doc_id, data, starts of repeated windows) to (doc_id, n_words, n_removed, kept text)."""
    for doc_id, data, starts in rows:
        words = (data or b"").split()
        if starts:
            change = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, np.array(starts) + WINDOW_WORDS, -1)
            kept = [words[k] for k in np.flatnonzero(np.cumsum(change)[:len(words)] == 0)]
        else:
            kept = words
        yield doc_id, len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8 bytes, words joined by a space).

    Windows are judged on the input, not on what is left. Null texts have no
    words. ``doc_id`` orders the documents: rows that share one count as the
    same place, so equal rows come out alike, and rows without one are kept
    whole.
    """
    texts = documents(docs)
    by_phrase = Window.partitionBy("phrase").orderBy("doc_id")
    other = F.lag("doc_id").over(by_phrase).isNotNull() | F.lead("doc_id").over(by_phrase).isNotNull()
    places = (texts.filter("doc_id IS NOT NULL").mapInArrow(_phrase_batches, "doc_id long, phrase long, place int, twice boolean")
              .withColumn("recurs", F.col("twice") | other).filter("recurs")
              .groupBy("doc_id").agg(F.collect_list("place").alias("places")).withColumnRenamed("doc_id", "of"))
    # Both joins take the texts dealt out by doc_id, so Spark moves them once.
    windows = (texts.join(places, F.col("doc_id") == F.col("of"), "left").select("doc_id", "data", "places")
               .mapInArrow(_window_batches, "window long, more int, doc_id long, start int"))
    earlier = F.rank().over(Window.partitionBy("window", "more").orderBy("doc_id", "start")) > 1
    repeated = (windows.withColumn("repeated", earlier).filter("repeated")
                .groupBy("doc_id").agg(F.collect_list("start").alias("starts")).withColumnRenamed("doc_id", "of"))
    return map_rows(texts.join(repeated, F.col("doc_id") == F.col("of"), "left").select("doc_id", "data", "starts"),
                    _keep_rest, "doc_id long, n_words long, n_removed long, kept binary", batch_rows=256)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents, as counts and a digest of the kept text."""
    kept = remove_repeated(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
