"""SentencePiece ids of whole texts and back, by a table of last tokens.

In a merge-based (BPE) encoding, each prefix of a text has one encoding, and
its last token tells the rest: cut it off and the next shorter prefix follows.
The encoder fills a table with the last token of every prefix. An automaton
finds the pieces that end at a position; the right one is the piece that the
merges keep apart from the last token of the prefix before it. The ids are
then read off backwards. The work grows with the text's length only, however
long a run without spaces is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import map_rows, table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MEMO_CHUNKS = 1_000_000
MEMO_CHARACTERS = 40
NEVER = float("inf")


class PieceEncoder:
    """Encodes like the sentencepiece library does with a merge-type model that writes unknown characters as bytes."""

    def __init__(self, model: str) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=model)
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model, "rb") as file:
            proto.ParseFromString(file.read())
        kinds, normalizer = proto.SentencePiece, proto.normalizer_spec
        plain = normalizer.add_dummy_prefix and not normalizer.remove_extra_whitespaces and not normalizer.precompiled_charsmap
        own = any(piece.type == kinds.USER_DEFINED for piece in proto.pieces)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback or not plain or own:
            raise ValueError(f"{model} is not a merge-type model with byte fallback and unchanged text")
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.pieces = {piece.piece: k for k, piece in enumerate(proto.pieces) if piece.type == kinds.NORMAL}
        self.text_of = {k: piece for piece, k in self.pieces.items()}
        # Merges with the highest score come first, of equal ones the leftmost.
        self.turn = {piece: -proto.pieces[k].score for piece, k in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), k))
        self.automaton.make_automaton()
        # If no piece has a space after another character, no merge crosses such a place.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.chunks = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.halves: dict[str, list[str]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}

    def _halves(self, piece: str) -> list[str]:
        """The two parts that the last merge of a piece puts together."""
        parts = self.halves.get(piece)
        if parts is None:
            parts = list(piece)
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda k: self.turn.get(parts[k] + parts[k + 1], NEVER))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = parts
        return parts

    def _edge(self, piece: str, side: int) -> list[str]:
        """What lies at one end of a piece while it is put together: from a single character to the piece."""
        edge = [piece]
        while len(edge[-1]) > 1:
            edge.append(self._halves(edge[-1])[side])
        return edge[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring pieces, or parts of them, across their border."""
        a, b = self._edge(self.text_of[left], -1), self._edge(self.text_of[right], 0)
        i = j = 0
        while True:
            next_a = self.turn[a[i + 1]] if i + 1 < len(a) else NEVER
            next_b = self.turn[b[j + 1]] if j + 1 < len(b) else NEVER
            across = self.turn.get(a[i] + b[j], NEVER)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _chunk(self, chunk: str) -> bytes:
        apart = self.apart
        last: list[tuple[int, int] | None] = [None] * (len(chunk) + 1)
        for end, found in self.automaton.iter(chunk):
            if last[end + 1] is None:
                before = last[end + 1 - found[0]]
                # A character that no piece has stands alone and never merges.
                if before is not None:
                    pair = before[1], found[1]
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(*pair)
                    if not fits:
                        continue
                last[end + 1] = found
        ids, end = [], len(chunk)
        while end:
            if last[end] is None:
                ids += [self.byte_ids[byte] for byte in reversed(chunk[end - 1].encode())]
                end -= 1
            else:
                ids.append(last[end][1])
                end -= last[end][0]
        packed = np.array(ids[::-1], "<u4").tobytes()
        if len(chunk) <= MEMO_CHARACTERS and len(self.memo) < MEMO_CHUNKS:
            self.memo[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids, without begin and end ids, as little-endian 32-bit integers."""
        if not text:
            return b""
        known = self.memo.get
        return b"".join([known(chunk) or self._chunk(chunk) for chunk in self.chunks.findall(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def piece_encoder(model: str) -> PieceEncoder:
    """One encoder for each Python worker; what it remembers serves all tasks that run there."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, its begin id, text ids and end id as little-endian 32-bit integers.

    A null text counts as empty. Repeated rows and rows without a doc_id are
    returned as they come; other columns are not read. ``model`` is a
    sentencepiece file that every worker can open.
    """
    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = piece_encoder(model)
        begin, end = (np.array([k], "<u4").tobytes() for k in (encoder.library.bos_id(), encoder.library.eos_id()))
        return ((doc_id, begin + encoder.encode(text or "") + end) for doc_id, text in rows)

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary", batch_rows=256)


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` rows (``doc_id``, ``ids``) with the ``text`` that their ids stand for; null ids give an empty text."""
    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = piece_encoder(model)
        return ((doc_id, ids, encoder.decode(ids or b"")) for doc_id, ids in rows)

    return map_rows(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, text string", batch_rows=256)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model = default_model()
    return decode_ids(encode_texts(table(spark, data_dir, "documents"), model), model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
