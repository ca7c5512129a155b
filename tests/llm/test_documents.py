"""Each operator on whole documents against a brute-force version of the same rule."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lotline.llm import (decontamination, language_id, quality_rules, repeated_passages, simhash_dedup, source_mixing,
                         surrogates, token_counts, token_files)
from lotline.llm.texts import table


def rows(df):
    return {row["doc_id"]: row for row in df.collect()}


def simhash(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_shard", [simhash_dedup.MAX_SHARD, 3])
def test_near_duplicate_groups_match_all_pairs(spark, odd_documents, max_shard):
    texts = {r["doc_id"]: simhash(r["text"]) for r in odd_documents.collect()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if b < a and group[a] != group[b] and (texts[a] ^ texts[b]).bit_count() <= 2:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = rows(simhash_dedup.near_duplicates(odd_documents, max_shard=max_shard))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{texts[i]:016x}", group[i]) for i in texts}


def test_quality_statistics_and_verdicts(spark, odd_documents, odd_dir):
    found = rows(quality_rules.quality_verdicts(odd_documents, table(spark, odd_dir, "labels")))
    for r in odd_documents.collect():
        words = (r["text"] or "").encode().split()
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (r["text"] or "").split("\n") if x.encode().strip()]
        got = found[r["doc_id"]]
        assert (got["n_words"], got["n_repeat_words"], got["n_dup_lines"]) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert got["word_chars"] == sum(len(w.decode()) for w in words)
        assert got["n_symbols"] == sum((r["text"] or "").count(c) for c in "#*$%&|<>")
        assert got["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got["base_failed"] and got["kept"])
    labels = {r["doc_id"]: r["quality"] for r in table(spark, odd_dir, "labels").collect()}
    judged = [(labels[i], r["kept"]) for i, r in found.items() if labels.get(i) is not None and not r["base_failed"]]
    assert sum(kept for good, kept in judged if good) >= 0.98 * sum(1 for good, _ in judged if good)
    assert sum(not kept for good, kept in judged if not good) >= 0.9 * sum(1 for good, _ in judged if not good)


def test_quality_without_labels_uses_fixed_limits_only(spark, texts):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {i for i, r in rows(quality_rules.quality_verdicts(texts, none)).items() if r["kept"]} == set()
    assert quality_rules.good_documents(texts, none).columns == texts.columns


def test_languages_of_held_out_documents(spark, sf_mid):
    found = language_id.document_languages(spark, sf_mid).join(table(spark, sf_mid, "documents").select("doc_id", "lang"), "doc_id")
    right, total = found.filter("held_out AND lang IS NOT NULL").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_language_is_undetermined_without_letters_or_labels(spark, texts):
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(texts, language_id.train(texts.filter("lang = 'xx'"))).collect()} == {("und", 0.0)}
    found = rows(language_id.identify(texts, language_id.train(texts)))
    assert [found[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3 and 0 < found[6]["score"] <= 1


def test_gradients_match_differences():
    tagger = language_id.ByteTagger(["a", "b", "c"], hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, answers = np.random.default_rng(1).integers(97, 105, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(tagger.probabilities(codes)[:, answers, np.arange(4)]).mean()

    found = tagger._gradients(codes, answers)
    for name, place in (("byte0", (4, 99)), ("byte1", (7, 100)), ("state0", (1, 2)), ("state1", (8, 0)), ("out0", (2, 1)), ("bias", (1, 0))):
        weights = tagger.weights[name]
        weights[place] += 1e-3
        above = loss()
        weights[place] -= 2e-3
        assert found[name][place] == pytest.approx((above - loss()) / 2e-3, rel=0.02, abs=1e-4)
        weights[place] += 1e-3


def test_token_files_round_trip(spark, odd_documents):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(token_files.default_tokenizer()), 0
    extra = spark.createDataFrame([(9001, "a <|endoftext|> b\u2028 Ж x\u0000y\n\n  z's 12³"), (9002, None)], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").union(extra)
    found = rows(token_files.encode_documents(docs))
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert tuple(found[r["doc_id"]])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packed_ids_of_every_width():
    ids = np.concatenate([np.arange(70_000), np.full(3, 1 << 31), np.arange(300)]).astype("<u4")
    assert (token_files.unpack(len(ids), *token_files.pack(ids)) == ids).all()


def test_repeated_passages_match_brute_force(spark, odd_documents):
    found, seen = rows(repeated_passages.remove_repeated(odd_documents)), set()
    for r in sorted(odd_documents.collect(), key=lambda r: r["doc_id"]):
        words = (r["text"] or "").encode().split()
        covered = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            covered.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        assert tuple(found[r["doc_id"]])[1:] == (len(words), len(covered), kept)


def test_token_counts_come_from_the_cache_the_second_time(spark, texts, tmp_path):
    import sentencepiece

    model, cache = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), str(tmp_path / "counts")
    count = sentencepiece.SentencePieceProcessor(model_file=model).encode
    want = {r["doc_id"]: (len((r["text"] or "").encode()), len(count(r["text"] or ""))) for r in texts.collect()}
    for _ in range(2):
        found = rows(token_counts.count_tokens(texts, model, cache))
        assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in found.items()} == want
        assert [i for i, r in found.items() if r["over_limit"]] == [6]
        assert spark.read.parquet(cache).count() == 4  # five texts, two of them equal, null counted as empty


def test_mix_meets_targets(spark, odd_documents):
    found = source_mixing.mix_sizes(odd_documents)
    sources = sorted({r["source"] for r in odd_documents.collect()}, key=lambda s: (s is None, s))
    sizes = Counter()
    for r in odd_documents.collect():
        sizes[r["source"]] += len((r["text"] or "").encode().split())
    weight, capped = {s: k % 3 + 1 for k, s in enumerate(sources)}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = left / sum(weight[s] for s in sources if s not in capped)
        over = {s for s in sources if s not in capped and share * weight[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    source_of = {r["doc_id"]: r["source"] for r in odd_documents.collect()}
    taken = Counter()
    for r in found.collect():
        source = source_of[r["doc_id"]]
        assert r["target"] == pytest.approx(3 * sizes[source] if source in capped else share * weight[source])
        assert r["source_size"] == sizes[source] and r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"]
    targets = {source_of[r["doc_id"]]: r["target"] for r in found.collect()}
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 50 for s in sources)
    assert source_mixing.mix(odd_documents).columns == odd_documents.columns


def test_benchmark_items_are_found(spark, sf_mid):
    docs, items = table(spark, sf_mid, "documents"), table(spark, sf_mid, "benchmark")
    plain = {r["item_id"]: " ".join(r["text"].lower().split()) for r in items.collect()}
    want = {(r["doc_id"], i) for r in docs.collect() for i, text in plain.items() if text in " ".join(r["text"].lower().split())}
    found = decontamination.find_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and all(r["similarity"] >= 0.8 for r in found)


def test_found_items_match_a_search_of_every_window(spark):
    # Made-up words: copies of items with some words changed, short items, items that share an id or have none.
    rng = np.random.default_rng(8)

    def words(n):
        return [f"w{k}" for k in rng.integers(0, 400, n)]

    items = [(k // 2, words(int(rng.integers(5, 70)))) for k in range(40)] + [(None, words(30)), (50, words(2)), (50, words(4)), (51, words(1))]
    docs = []
    for k in range(300):
        copy = list(items[rng.integers(len(items))][1])
        for at in rng.integers(0, len(copy), rng.integers(0, 4)) if len(copy) > 20 else []:
            copy[at] = "changed"
        docs.append((k, words(20) + copy + words(int(rng.integers(0, 30)))))

    def similar(a, b):
        both = Counter(a) & Counter(b)
        return sum(both.values()) / (len(a) + len(b) - sum(both.values()))

    expected = set()
    for doc, text in docs:
        for item, wanted in items:
            size = min(5, len(wanted))
            runs, item_runs = (list(zip(*(x[j:] for j in range(size)))) for x in (text, wanted))
            if any(similar(runs[at:at + len(item_runs)], item_runs) >= 0.8 for at in range(len(runs))):
                expected.add((doc, item))
    found = decontamination.find_items(spark.createDataFrame([(k, " ".join(w)) for k, w in docs], "doc_id long, text string"),
                                       spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string"))
    assert len(expected) > 150 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_changed_item_counts_while_it_is_similar(spark):
    words = [f"w{k}" for k in range(60)]
    near, far = words.copy(), words.copy()
    near[30], far[10], far[25], far[45] = "x", "x", "x", "x"
    docs = spark.createDataFrame([(k, " ".join(["before"] * 9 + w + ["after"] * 9)) for k, w in enumerate([words, near, far])] + [(7, None), (8, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words).upper()), (2, None), (3, " ")], "item_id long, text string")
    found = rows(decontamination.find_items(docs, items))
    assert set(found) == {0, 1} and found[0]["similarity"] == 1 and found[1]["first_word"] == 9
    assert found[1]["similarity"] == pytest.approx(51 / 61)


def test_surrogates_keep_format_and_identity(spark):
    # All persons, addresses and numbers here are made up for the test.
    text = ("Ask Mr. John Smith or Mrs Smith; Mr Smith is at 706-555-3138, +1 (706) 555-3138 or A@b.com, not a@b.com. "
            "госпожа Иванова: 1.2.3.4, card 4111 1111 1111 1111")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no data, chapter 12"), (5, text)], "doc_id long, text string")
    found = rows(surrogates.replace_personal_data(docs, "key"))
    assert [found[i]["n_replaced"] for i in range(1, 6)] == [11, 0, 0, 0, 11]
    assert [found[i]["text"] for i in (2, 3, 4)] == [None, "", "no data, chapter 12"]
    new = found[1]["text"]
    assert new == found[5]["text"] and not any(x in new for x in ("John", "Smith", "3138", "b.com", "Иванова", "4111"))
    shape = r"Ask Mr\. (\w+n) (\w+n) or Mrs (\w+a); Mr \2 is at (\d{3})-(\d{3})-(\d{4}), \+1 \(\4\) \5-\6 or (\S+@\S+), not \7\. госпожа [А-Я][а-я]+а: 10\.\d+\.\d+\.\d+, card 9\d{3} \d{4} \d{4} \d{4}"
    assert re.fullmatch(shape, new), new


def test_access_tokens_of_any_case_and_length(spark):
    # The tokens are made up for the test.
    short, long = "9233a8ec" * 4, "0f1e2d3c4b5a6978" * 12
    mixed = short[:16].upper() + short[16:]
    docs = spark.createDataFrame([(1, f"{short} {short.upper()} {mixed} {long} {long.upper()}")], "doc_id long, text string")
    found = rows(surrogates.replace_personal_data(docs, "key"))[1]
    a, b, c, d, e = found["text"].split(" ")
    assert found["n_replaced"] == 5 and a != short and d != long and d[:64] != d[64:128]
    assert (len(a), len(d)) == (32, 192) and re.fullmatch("[0-9a-f]+", a + d)
    assert (b, e) == (a.upper(), d.upper()) and c.lower() == a and c not in (a, b)


def test_names_are_replaced_wherever_the_text_has_them(spark):
    # All persons here are made up for the test.
    rows_in = [(1, "Mr John Paul Smith came. Smith said: SMITH's car, Paul! Smithy and a smith stay."), (2, "Smith Street"),
               (3, "Frau von Berg, Señor J. Pérez de la Cruz. Then Berg met Cruz and Pérez."), (4, "Mr Reed Mrs Lund. Lund, Reed")]
    found = rows(surrogates.replace_personal_data(spark.createDataFrame(rows_in, "doc_id long, text string"), "key"))
    assert [found[i]["n_replaced"] for i in (1, 2, 3, 4)] == [6, 0, 6, 4]
    one = re.fullmatch(r"Mr (\w+n) (\w+n) (\w+n) came\. \3 said: ([A-Z]+)'s car, \2! Smithy and a smith stay\.", found[1]["text"])
    assert one and one[4] == one[3].upper() and found[2]["text"] == "Smith Street"
    assert re.fullmatch(r"Frau von (\w+a), Señor J\. (\w+n) de la (\w+n)\. Then \1 met \3 and \2\.", found[3]["text"])
    assert re.fullmatch(r"Mr (\w+n) Mrs (\w+a)\. \2, \1", found[4]["text"])


def test_phone_numbers_of_other_countries(spark):
    # All numbers are made up for the test.
    phones = ["+44 20 7946 0958", "+44 (0)20 7946 0958", "0044 20 79460958", "+49 30 12345678", "06 12 34 56 78", "7065553138", "706-555-3138",
              "030/12345678", "612 345 678", "+7 495 123-45-67", "8 (495) 123-45-67", "+33612345678", "+34 706 555 3138"]
    others = ["01.02.2023 12:30", "0.7065553138", "1700000000", "12 345 678", "2023-01-02 10:20:30"]
    cards = ["0054994038693466", "0454 9940 3869 3466"]
    docs = spark.createDataFrame(list(enumerate(phones + others + cards)), "doc_id long, text string")
    found = rows(surrogates.replace_personal_data(docs, "key"))
    new = [found[k]["text"] for k in range(len(found))]
    assert new[len(phones):-2] == others and re.fullmatch(r"9\d{15} 9\d{3} \d{4} \d{4} \d{4}", " ".join(new[-2:])) and new[-1][-4:] != "3466"
    for old, drawn in zip(phones, new):
        assert drawn != old and re.sub(r"\d", "9", drawn) == re.sub(r"\d", "9", old), (old, drawn)
    digits = [re.sub(r"\(0\)|\D", "", drawn) for drawn in new]
    assert digits[0] == digits[1] == digits[2][2:] and digits[0][:2] == "44" and digits[3][:2] == "49" and new[4][0] == "0"
    assert digits[5] == digits[6] != digits[12][-10:]


def test_shared_surrogates_are_drawn_again(spark, monkeypatch):
    real = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda kind, entity, attempt, key: F.when(attempt == 0, "same").otherwise(real(kind, entity, attempt, key)))
    found = spark.createDataFrame([("mail", f"person{k}@mail.test") for k in range(20)], "kind string, entity string")
    assigned = surrogates.assign_surrogates(found, "key").collect()
    assert len(assigned) == len({r["surrogate"] for r in assigned}) == 20


def test_empty_tables(spark, texts):
    none, no_items = texts.limit(0), spark.createDataFrame([], "item_id long, text string")
    for result in (simhash_dedup.near_duplicates(none), repeated_passages.remove_repeated(none), source_mixing.mix_sizes(none),
                   token_files.encode_documents(none), surrogates.replace_personal_data(none, "key"),
                   quality_rules.quality_verdicts(none, spark.createDataFrame([], "doc_id long, quality int")),
                   language_id.identify(none, language_id.train(none)), decontamination.find_items(none, no_items),
                   decontamination.find_items(texts, no_items)):
        assert result.count() == 0


def test_very_long_and_missing_texts(spark, texts):
    kept = rows(repeated_passages.remove_repeated(texts))
    assert kept[6]["n_words"] == 120_000 and kept[6]["n_removed"] == 119_998
    groups = rows(simhash_dedup.near_duplicates(texts))
    assert [groups[i]["component_id"] for i in range(1, 7)] == [1, 2, 2, 2, 1, 6]
    assert groups[2]["fingerprint"] == "0" * 16
