"""Which tokens of two tokenizers cover the same text, and how often across the corpus.

Both tokenizations of a text cover the same bytes. For each token, an as-of
merge by document finds the token of the other side that covers its first
byte; both directions together give all overlaps. Where a token and the one
that covers it start together, both sides ended a token just before: there a
new group begins. Tokens of one group are linked.

A task merges the tokens of many documents at once, and hands on one row for
each pair of ids that a document links, so a frequent pair is one row per
document at most and is counted before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.piece_encoding import SPACE, default_model, piece_encoder
from lotline.llm.texts import table
from lotline.llm.token_files import TextEncoder, default_tokenizer
from lotline.sources.tables import materialize

BYTES_AT_ONCE = 1 << 20

#: A document's own row has ``a_id`` null; its other rows are the pairs of ids that it links, ``links`` times.
ALIGNED = ("row long, a_id int, b_id int, links long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string")


class TokenPair:
    """Two tokenizers with the number of bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a, self.b = TextEncoder(byte_level), piece_encoder(pieces)
        self.a.tokenizer.encode_special_tokens = True
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for entry, k in vocabulary.items():
            # In a byte-level vocabulary each character of an entry stands for one byte.
            self.a_sizes[k] = len(entry)
        library = self.b.library
        self.b_sizes = np.array([1 if library.is_byte(k) else len(library.id_to_piece(k).replace(SPACE, " ").encode())
                                 for k in range(library.vocab_size())])
        ids = max(len(self.a_sizes), len(self.b_sizes))
        # Every id as text with each mark that can follow it, padded with zero bytes.
        numbers = np.arange(ids).astype(f"S{len(str(ids))}")
        self.written = np.stack([np.char.add(numbers, mark) for mark in (b",", b"|", b";")], axis=1)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for a space and the text; none if the two do not stand for exactly these bytes."""
        none = np.zeros(0, "<u4"), np.zeros(0, "<u4")
        if not text:
            return none
        a, b = np.frombuffer(self.a.encode(" " + text), "<u4"), np.frombuffer(self.b.encode(text), "<u4")
        # Neither side loses a byte; the only change is that a mark for spaces in the text becomes a shorter space.
        size = len(text.encode()) + 1
        same = self.a_sizes[a].sum() == size == self.b_sizes[b].sum()
        return (a, b) if same else none


@lru_cache(maxsize=1)
def _token_pair(byte_level: str, pieces: str) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _side(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """The tokens of all documents in a row, with document number and start; documents lie end to end."""
    every = np.concatenate(ids).astype(np.int64)
    ends = np.cumsum(sizes[every])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), list(map(len, ids))), "start": ends - sizes[every], "id": every})


def _covering(tokens: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """For each token, the other side's token that covers its first byte: its number (``other_token``) and start."""
    merged = pd.merge_asof(tokens[["doc", "start"]], other[["doc", "start"]].assign(other_token=np.arange(len(other))), on="start", by="doc")
    return merged.assign(other_start=other["start"].to_numpy()[merged["other_token"]])


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs (``a_token``, ``b_token``) of token numbers that share a byte."""
    from_a, from_b = _covering(a, b), _covering(b, a)
    return pd.concat([pd.DataFrame({"a_token": np.arange(len(a)), "b_token": from_a["other_token"]}),
                      pd.DataFrame({"a_token": from_b["other_token"], "b_token": np.arange(len(b))})]).drop_duplicates()


def groups(tokens: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """The group number of each token: a new group begins where tokens of both sides start together."""
    merged = _covering(tokens, other)
    return np.cumsum(merged["start"].to_numpy() == merged["other_start"].to_numpy()) - 1


def _distinct(key: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the total weight of each."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    return key[first], np.add.reduceat(weight[order], first) if len(key) else weight


def _pairs(group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every group, its distinct ids of one side with those of the other: (group, a, b, token pairs)."""
    a_key, a_count = _distinct(group << 32 | a, np.ones(len(a), np.int64))
    b_key, b_count = _distinct(b_group << 32 | b, np.ones(len(b), np.int64))
    partners = np.bincount(b_key >> 32, minlength=(a_key[-1] >> 32) + 1)
    first = np.cumsum(partners) - partners
    times = partners[a_key >> 32]
    left = np.repeat(np.arange(len(a_key)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first[a_key[left] >> 32]
    return a_key[left] >> 32, a_key[left] & 0xFFFFFFFF, b_key[right] & 0xFFFFFFFF, a_count[left] * b_count[right]


def _aligned(pair: TokenPair, rows: range, doc_ids: list[int], texts: list[str | None]) -> Iterator[dict]:
    """Columns of ``ALIGNED`` for some documents: first their own rows, then their pairs of ids."""
    found = [pair.tokens(text) for text in texts]
    a_ids, b_ids = [a for a, _ in found], [b for _, b in found]
    n_docs, digests = len(found), [""] * len(found)
    n_groups = n_links = np.zeros(n_docs, np.int64)
    a, b = _side(a_ids, pair.a_sizes), _side(b_ids, pair.b_sizes)
    links = None
    if len(a):
        a_group, b_group = groups(a, b), groups(b, a)
        doc_of = np.zeros(a_group[-1] + 1, np.int64)
        doc_of[a_group] = a["doc"]
        n_groups = np.bincount(doc_of, minlength=n_docs)
        n_links = np.zeros(n_docs, np.int64)
        np.add.at(n_links, doc_of, np.bincount(a_group) * np.bincount(b_group))
        digests = _written_groups(pair, a, b, a_group, b_group, n_docs)
        group, a_id, b_id, count = _pairs(a_group, a["id"].to_numpy(), b_group, b["id"].to_numpy())
        # One number for (document, a, b): fewer than 2^20 documents are taken at once.
        key, count = _distinct(doc_of[group] << 44 | a_id << 22 | b_id, count)
        links = {"row": (key >> 44) + rows.start, "a_id": key >> 22 & 0x3FFFFF, "b_id": key & 0x3FFFFF, "links": count}
    yield {"row": rows, "doc_id": doc_ids, "n_a": list(map(len, a_ids)), "n_b": list(map(len, b_ids)),
           "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests}
    if links:
        yield links


def _written_groups(pair: TokenPair, a: pd.DataFrame, b: pd.DataFrame, a_group: np.ndarray, b_group: np.ndarray,
                    n_docs: int) -> list[str]:
    """SHA-256 of every document's groups written as ``a1,a2|b1;a3|b2``; empty without tokens."""
    place = np.concatenate([2 * a_group, 2 * b_group + 1])
    order = np.argsort(place, kind="stable")
    place, doc = place[order], np.concatenate([a["doc"], b["doc"]])[order]
    last = np.r_[place[1:] != place[:-1], True]
    text = pair.written[np.concatenate([a["id"], b["id"]])[order], np.where(last, 1 + place % 2, 0)]
    letters = text.view(np.uint8).reshape(len(text), -1)
    used = np.bincount(doc, (letters != 0).sum(axis=1), minlength=n_docs).astype(np.int64)
    data, ends = letters[letters != 0].tobytes(), np.cumsum(used)
    return [hashlib.sha256(data[end - size:end - 1]).hexdigest() if size else "" for end, size in zip(ends.tolist(), used.tolist())]


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Rows of ``ALIGNED``: every document's counts, and the id pairs that it links with their number of token pairs.

    ``byte_level`` is a file of the tokenizers library with byte-level
    entries, ``pieces`` a sentencepiece model; special tokens' strings are
    plain text. Null and empty texts, and texts that one side changes, have no
    tokens. Every row is a document of its own, also if rows repeat or have no
    doc_id; ``row`` tells them apart. Other columns are not read.
    """
    from lotline.llm.texts import _arrow_schema

    schema = _arrow_schema(docs.sparkSession, ALIGNED)

    def batch(columns: dict) -> pa.RecordBatch:
        size = len(columns["row"])
        arrays = [pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(size, field.type) for field in schema]
        return pa.record_batch(arrays, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, at = _token_pair(byte_level, pieces), TaskContext.get().partitionId() << 40
        doc_ids, texts, size = [], [], 0

        def aligned() -> Iterator[pa.RecordBatch]:
            return map(batch, _aligned(pair, range(at, at + len(texts)), doc_ids, texts))

        for rows in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in rows.columns)):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 1
                if size >= BYTES_AT_ONCE:
                    yield from aligned()
                    at, doc_ids, texts, size = at + len(texts), [], [], 0
        if texts:
            yield from aligned()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids, how many documents link it, and whether no partner of its first id is in more."""
    counts = aligned.filter("a_id IS NOT NULL").groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", F.col("n_docs") == most)


def compare_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: its tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts the links whose pair of ids is the most common one of
    its first id, ties included; ``count_sum`` adds up the number of documents
    that have each link.
    """
    aligned = materialize(align(docs, byte_level, pieces), "aligned-tokens")
    counts = materialize(link_counts(aligned), "link-counts")
    # The pairs of a large corpus are too many to broadcast, so the join is a shuffled one at every size.
    links = aligned.filter("a_id IS NOT NULL").select("row", "a_id", "b_id", "links")
    sums = (links.join(counts.hint("merge"), ["a_id", "b_id"]).groupBy("row")
            .agg(F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("links") * F.col("n_docs")).alias("count_sum")))
    return (aligned.filter("a_id IS NULL").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
            .join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A byte-level and a piece tokenizer aligned over all documents."""
    return compare_tokens(table(spark, data_dir, "documents"), default_tokenizer(), default_model())
