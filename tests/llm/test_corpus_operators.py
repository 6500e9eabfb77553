"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orgscope.llm import bpe, fingerprints, language, mixing, nearest_codes, packing, repeated_bytes, repeated_lines, repeated_passages, sharding, similar_documents
from orgscope.session import finished_tables, materialize, shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up words; copies, edited copies, a shared passage, and null, empty and blank texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (300, 120, 90, 60, 51, 12, 6, 5, 3, 1)]
    passage = " ".join(rng.choices(words, k=70))
    edited = base[0].split()
    edited[150] = "changed"
    out = base + [base[0], base[1], " ".join(edited), f"x {passage} y", f"{passage} z", f"q {passage}", base[6] + " more", base[6].upper()]
    return [*out, None, "", "  \n\t ", "-" * 200, "-" * 300, "1234 5678"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa", f"s{i % 4}" if i % 5 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def repeated(sequences, window):
    first, gone = {}, []
    for doc, seq in enumerate(sequences):
        for i in range(len(seq) - window + 1):
            first.setdefault(tuple(seq[i : i + window]), doc)
    for doc, seq in enumerate(sequences):
        starts = [i for i in range(len(seq) - window + 1) if first[tuple(seq[i : i + window])] < doc]
        gone.append({j for i in starts for j in range(i, i + window)})
    return gone


def test_repeated_passages(docs, texts):
    words = [(t or "").encode().split() for t in texts]
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, gone in enumerate(repeated(words, 50)):
        kept = b" ".join(w for j, w in enumerate(words[i]) if j not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(words[i]), len(gone), kept)


def test_repeated_passages_of_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(2, f"new {passage}"), (1, passage), (3, None), (None, f"{passage} last"), (4, ""), (5, "few words"), (1, passage)]  # made-up texts
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = [(str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in got]
    assert sorted(removed) == [("1", 60, 0), ("1", 60, 0), ("2", 61, 60), ("3", 0, 0), ("4", 0, 0), ("5", 2, 0), ("None", 61, 60)]


def test_keys_found_in_a_batch():
    values = np.array([7, 2**64 - 1, 0, 7, 3], np.uint64)
    for keys in ([], [7], [0, 3, 7, 2**64 - 1]):
        known = np.array(keys, np.uint64)
        assert packing.found_in(known, values).tolist() == packing.contains(known, values).tolist() == [v in keys for v in values.tolist()]
        assert packing.found_in(known, values[:0]).tolist() == []


def test_repeated_bytes(docs, texts):
    data = [(t or "").encode() for t in texts]
    got = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    for i, gone in enumerate(repeated(data, 50)):
        kept = bytes(b for j, b in enumerate(data[i]) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        assert (got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(gone), spans, kept)


def check_similar_documents(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents.group_similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_documents(docs, texts):
    check_similar_documents(docs, texts)


def test_similar_short_documents(spark):
    texts = []
    for n in range(5, 16):
        words = [f"w{n}x{i}" for i in range(n)]
        texts += [" ".join(words[:-1] + [end]) for end in ("one", "other")]  # differ at the end
        texts += [" ".join(f"v{w}" for w in words[:k]) for k in (n, n - 1)]  # one is longer
    check_similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_unlike_long_documents_are_not_compared_in_full(spark, monkeypatch):
    # made-up texts, each two of which have one part in common, and a shortened copy
    parts = {pair: " ".join(f"w{pair[0]}x{pair[1]}x{i}" for i in range(900)) for pair in combinations(range(6), 2)}
    texts = [" ".join(part for pair, part in parts.items() if i in pair) for i in range(6)]
    texts.append(" ".join(texts[5].split()[:-600]))
    written = {}

    def keep(df, label, **how):
        table = materialize(df, label, **how)
        written[label] = written.get(label, 0) + table.count()  # counted now, as working tables are removed after use
        return table

    monkeypatch.setattr(similar_documents, "materialize", keep)
    check_similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
    assert written["pairs-to-compare"] == 1


def test_packed_texts_are_removed_after_use(spark):
    pattern = f"{shared_dir(spark)}/orgscope/packed-texts-*"
    before = finished_tables(spark, pattern)
    grouped = similar_documents.group_similar_documents(spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string"))
    assert finished_tables(spark, pattern) == before
    assert {r["component_id"] for r in grouped.collect()} == {1}


def test_lines_keep_one_of_each_group(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(2, "One two three, four five!\nshort line"), (1, "a\none TWO three four five"), (3, long), (4, long.replace("word7 ", "")), (5, None), (6, "")]
    out = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc"]["doc_id"]: (r["n_lines"], r["n_removed"], r["kept_text"]) for r in out}
    assert got == {1: (2, 0, rows[1][1]), 2: (2, 1, "short line"), 3: (1, 0, long), 4: (1, 1, ""), 5: (0, 0, None), 6: (1, 0, "")}


def test_lines_with_one_edited_word_are_repeats(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))  # made-up words
    rows, edited = [], {}
    for n in (5, 6, 8, 10, 15, 16, 17, 20, 25, 40):
        for kind in ("replaced", "added", "left out") if n > 5 else ("replaced", "added"):
            for _ in range(10):
                line = [word() for _ in range(n)]
                at = rng.randrange(n)
                other = line[:at] + [word()] * (kind != "left out") + line[at + (kind != "added") :]
                rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(other))]
                edited[len(rows) - 1] = (n, kind)
    out = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()
    assert {r["doc"]["doc_id"] for r in out} == set(edited)


def test_very_many_lines_in_one_text(spark):
    text = "\n".join(f"part {n % 50}" for n in range(100_000))
    rows = [(1, text), (2, f"{text}\nlast"), (3, ""), (4, None)]
    out = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    first = "\n".join(f"part {n}" for n in range(50))
    assert {r["doc"]["doc_id"]: (r["n_removed"], r["kept_text"]) for r in out} == {1: (99_950, first), 2: (100_000, "last"), 3: (0, ""), 4: (0, None)}


def test_short_and_unspaced_lines_are_repeats(spark):
    rng = random.Random(13)
    chinese = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(30))  # made-up text without meaning
    first = ["All rights reserved", "", "---", chinese, chinese[:6], "internationalization responsibilities committee", "chapter 12"]
    second = ["all rights reserved.", "", "---", chinese[:9] + "x" + chinese[10:], chinese[:6], "internationalisation responsibilities committee", "chapter 13"]
    rows = [(1, "\n".join(first)), (2, "\n".join(second))]
    got = {r["doc"]["doc_id"]: r["kept_text"] for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\n---\nchapter 13"}


def test_nearest_codes_are_exact(spark):
    rng = random.Random(3)
    codes = [rng.getrandbits(63) for _ in range(150)]
    codes += [codes[0]] * 15 + [codes[1] ^ 1, codes[1] ^ 6]
    df = spark.createDataFrame([*enumerate(codes), (None, 5), (999, None)], "id long, code long")
    got = {}
    for r in nearest_codes.nearest_codes(df, df.where("id % 50 = 0"), k=5, first_radius=4).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["distance"], r["id"])
    for q in (0, 50, 100, 150):
        expected = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:5]
        assert [got[q][rank] for rank in range(1, 6)] == expected


def test_fingerprints_survive_moves(spark, texts):
    moved = spark.createDataFrame([(texts[0], "moved " + texts[0]), (texts[0], texts[1]), (None, ""), ("", texts[0])], "a string, b string")
    near = moved.select(fingerprints.containment(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()
    assert near[0][0] > 0.8 and near[1][0] < 0.1 and near[2][0] == 1.0 and near[3][0] == 0.0


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language.fit_language(spark.createDataFrame([*rows[:20], (90, None, "aa"), (91, "abc", None)], "doc_id long, text string, lang string"))
    odd = [(97, None, None), (98, "123 !", None), (99, "", None)]
    got = {r["doc_id"]: r for r in language.tell_language(spark.createDataFrame([*rows[20:], *odd], "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[20:])
    assert {(got[i]["lang_pred"], got[i]["score"]) for i, _, _ in odd} == {("und", 0.0)}


def test_unlabelled_texts_do_not_shrink_the_sample(spark):
    labelled = [(f"{letters} {i}", lang) for i in range(20) for lang, letters in (("aa", "abcde"), ("bb", "vwxyz"))]
    schema = "text string, lang string"
    alone = language.fit_language(spark.createDataFrame(labelled, schema), sample_rows=40)
    among = language.fit_language(spark.createDataFrame(labelled + [(f"text {i}", None) for i in range(4000)], schema), sample_rows=40)
    assert among.languages == alone.languages == ["aa", "bb"]
    assert (among.slots == alone.slots).all() and (among.priors == alone.priors).all()


def test_tokens_equal_the_library(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    for text in [*filter(None, texts), "It's ΑΣ Σας<|endoftext|>İx é   ½ 12 👍🏽!!", "a\x1cb\x85c"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(own.encode(text)).cast("I")) == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_shards_and_growth(docs):
    tree = sharding.even_tree(4, 1, 2)
    rows = sharding.assign_shards(docs, tree, sharding.with_new_region(tree), blocks=3).collect()
    assert len(rows) == docs.count() and all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_its_targets(docs):
    rows = mixing.take_words(docs, blocks=3).collect()
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["doc"]["source"], []).append(r)
    assert abs(sum(own[0]["target"] for own in by_source.values()) - total) < 1e-6
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * sum(r["size"] for r in own) + 1e-6
    assert mixing.mix_documents(docs, blocks=3).select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] == sum(r["taken"] for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (repeated_passages.remove_repeated_passages, repeated_bytes.remove_repeated_bytes, similar_documents.group_similar_documents, repeated_lines.remove_repeated_lines, mixing.take_words):
        assert operator(none).count() == 0
    assert language.tell_language(none, language.fit_language(none)).count() == 0
