"""Piece ids and token alignment against the libraries and a brute-force version."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lotline.llm import piece_encoding, token_alignment
from lotline.llm.token_files import default_tokenizer


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_encoding.default_model())


def test_pieces_match_the_library_on_made_up_texts(library):
    encoder, draw = piece_encoding.PieceEncoder(piece_encoding.default_model()), random.Random(5)
    pieces = list(encoder.pieces)
    alphabets = ["aet hinsro .,\n", ["ab", "aa", "a", "=", "==", " ", "  ", "\t", "▁"], [chr(k) for k in range(1, 0x2FF)],
                 [chr(k) for k in range(0x370, 0xD7FF, 7)], pieces]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(1, 50))) for _ in range(5000)]
    texts += [" " * n + end for n in range(70) for end in ("", "the")] + ["x" * 50_000, "<s> </s> <0x41>"]
    assert [t for t in texts if np.frombuffer(encoder.encode(t), "<u4").tolist() != library.encode(t)] == []


def test_ids_and_decoded_texts_of_documents(odd_documents, library):
    model = piece_encoding.default_model()
    found = piece_encoding.decode_ids(piece_encoding.encode_texts(odd_documents, model), model).collect()
    expected = [(r["doc_id"], library.encode(r["text"] or "", add_bos=True, add_eos=True)) for r in odd_documents.collect()]
    key = str
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found), key=key) == sorted(expected, key=key)
    assert all(r["text"] == library.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in found)


def brute_force(texts, library):
    """Expected columns of each text, from offsets found token by token."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    aligned = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i) else
                  library.id_to_piece(i).replace("▁", " ").encode()) for i in library.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
                cuts = sorted(ends[0] & ends[1])
                groups = [([], []) for _ in cuts]
                for side, tokens in enumerate((a, b)):
                    for (i, _), end in zip(tokens, np.cumsum([len(x) for _, x in tokens])):
                        groups[bisect_left(cuts, end)][side].append(i)
        aligned.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in aligned]
    docs = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    for groups, found in zip(aligned, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
               sum(n for (a, b), n in found.items() if docs[a, b] == most[a]), sum(n * docs[p] for p, n in found.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_alignment_matches_brute_force(spark, odd_documents, library):
    # Made-up texts beside the stored ones: special tokens' strings, characters of several tokens, the space mark itself.
    extra = ["<|endoftext|> </s> <s>", "日本語のテキスト 🙂🙂 مرحبا", "a▁b", "x" * 3000, " \n  \n", "naïve  café\t" * 300]
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect()] + [(None, t) for t in extra]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, row int, links int").repartition(5)
    found = token_alignment.compare_tokens(docs, default_tokenizer(), piece_encoding.default_model()).collect()
    expected = [(i, *r) for (i, _), r in zip(rows, brute_force([t for _, t in rows], library))]
    assert sorted(((r["doc_id"], *(r[c] for c in COLUMNS)) for r in found), key=str) == sorted(expected, key=str)
    none = token_alignment.compare_tokens(docs.limit(0), default_tokenizer(), piece_encoding.default_model())
    assert none.isEmpty() and none.columns == ["doc_id", *COLUMNS]


def test_overlaps_share_a_byte(library):
    pair = token_alignment.TokenPair(default_tokenizer(), piece_encoding.default_model())
    found = [pair.tokens(t) for t in ("unbelievable misfortunes, naïve", "日本語 🙂")]
    a = token_alignment._side([x for x, _ in found], pair.a_sizes)
    b = token_alignment._side([y for _, y in found], pair.b_sizes)
    a_end, b_end = a["start"] + pair.a_sizes[a["id"]], b["start"] + pair.b_sizes[b["id"]]
    expected = {(i, j) for i in range(len(a)) for j in range(len(b)) if a["start"][i] < b_end[j] and b["start"][j] < a_end[i]}
    assert {tuple(map(int, p)) for p in token_alignment.overlaps(a, b).itertuples(index=False)} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_encoding.decode_ids(piece_encoding.encode_texts(none, piece_encoding.default_model()), piece_encoding.default_model()).isEmpty()
