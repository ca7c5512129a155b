"""Token ids of a corpus in a compact binary form, in document order.

Documents are encoded in ascending ``doc_id`` order and packed into blocks.
In a block, ids are replaced by their rank by frequency, so the common ones
are small numbers, and ranks are stored in one to four bytes each. The lengths
stand apart in control bytes, two bits for each of four ranks, so a reader
unpacks a whole block with one numpy table lookup instead of a loop.

Blocks are rows of a Parquet table: Spark writes them from many tasks at once,
commits them together, and reads them from any storage it knows.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.texts import map_rows, table
from lotline.session import checkpoint_root

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
MEMO_WORDS = 1_000_000

#: For each control byte, which of the 16 bytes of four 32-bit ranks are stored.
STORED = np.array([[byte <= control >> 2 * rank & 3 for rank in range(4) for byte in range(4)] for control in range(256)])

BLOCK = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
         "ids_by_rank binary, control binary, ranks binary")


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, rank bytes) of an array of token ids."""
    found, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(found), "<u4")
    rank[order] = np.arange(len(found))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[:len(ids)] = rank[place]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return found[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8)[STORED[control].ravel()].tobytes()


def unpack(n_tokens: int, ids_by_rank: bytes, control: bytes, ranks: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    stored = STORED[np.frombuffer(control, np.uint8)].ravel()
    spread = np.zeros(len(stored), np.uint8)
    spread[stored] = np.frombuffer(ranks, np.uint8)
    return np.frombuffer(ids_by_rank, "<u4")[spread.view("<u4")[:n_tokens]]


class TextEncoder:
    """A tokenizer that encodes each distinct word once.

    Byte-level BPE splits a text into words and never merges across them, so
    a text's ids are its words' ids in a row. The split is spelled out here
    for Latin letters only; texts with other characters or with the strings
    of special tokens go through the library whole, and so does everything if
    the tokenizer is of another kind.
    """

    LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
    WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        byte_level = isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) and self.tokenizer.normalizer is None
        self.whole = re.compile("|".join(["[^\x00-ɏ]", *special]) if byte_level else "")
        self.model = self.tokenizer.model
        self.letters = self._byte_letters()
        self.memo: dict[str, bytes] = {}

    @staticmethod
    def _byte_letters() -> dict[int, int]:
        """The printable character that stands for each byte in a byte-level vocabulary."""
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}

    def _word(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        ids = np.array([token.id for token in tokens], "<u4").tobytes()
        if len(self.memo) < MEMO_WORDS:
            self.memo[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if self.whole.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known = self.memo.get
        return b"".join([known(word) or self._word(word) for word in self.WORDS.findall(text)])


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker; its memo serves all tasks that run there."""
    return TextEncoder(path)


def default_tokenizer(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text (null as empty), end each with ``end_id``, and write the blocks to ``path``.

    ``tokenizer`` is a file that every worker can open. Rows with the same
    doc_id stay apart and next to each other; rows without one come first.
    """
    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        part, encoder, end = TaskContext.get().partitionId(), _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, texts, waiting, first = [], [], 0, 0

        def block() -> tuple:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return part, first, len(ids), doc_ids, [len(t) // 4 for t in texts], *pack(ids)

        for doc_id, text in rows:
            doc_ids.append(doc_id)
            texts.append(encoder.encode(text or "") + end)
            waiting += len(texts[-1]) // 4
            if waiting >= BLOCK_TOKENS:
                yield block()
                doc_ids, texts, waiting, first = [], [], 0, first + waiting
        if texts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, blocks, BLOCK, batch_rows=1).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit little-endian)."""
    def texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part_start, first, n_tokens, doc_ids, doc_tokens, *packed in rows:
            ids, at = unpack(n_tokens, *packed), 0
            for doc_id, size in zip(doc_ids, doc_tokens):
                yield doc_id, part_start + first + at, ids[at:at + size].tobytes()
                at += size

    return map_rows(_with_part_start(spark, path), texts, "doc_id long, start long, ids binary", batch_rows=256)


def _with_part_start(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with the ids in all parts before theirs in place of ``part``."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote blocks, so the table is small enough to broadcast.
    starts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
              .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start")))
    return blocks.join(F.broadcast(starts), "part").select("part_start", *(c for c in blocks.columns if c != "part"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document read from token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write token files for ``docs`` to a new shared folder and return the digests read back from them."""
    path = f"{checkpoint_root(docs.sparkSession)}/lotline-tables/{uuid.uuid4().hex}/token-files"
    write_token_files(docs, path, default_tokenizer())
    return token_digests(docs.sparkSession, path)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, as digests read back from the files."""
    return encode_documents(table(spark, data_dir, "documents"))
