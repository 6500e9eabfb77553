"""Texts and vectors of unusual size or number, all made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orgscope.llm import language
from orgscope.llm.nearest_codes import nearest_codes, sign_code

SAMPLES = {"aa": "the cat sat on the mat and the dog ran", "bb": "der Hund lief und die Katze saß auf der Matte"}


def test_language_of_long_texts(spark):
    rows = [(i, SAMPLES[lang] + f" {i}", lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, (SAMPLES["aa"] + " ") * 100_000), (2, (SAMPLES["bb"] + " ") * 100_000), (3, "1 2"), (4, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.tell_language(docs, model).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}


def test_pieces_lose_no_ngram(monkeypatch):
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz" * 3, np.uint8)
    offsets = np.array([0, 0, 5, 6, 30, 78, 78])
    (whole, edges), = language._pieces(data, offsets)
    assert edges.tolist() == offsets.tolist()
    monkeypatch.setattr(language, "PIECE_BYTES", 7)
    parts = [grams for grams, _ in language._pieces(data, offsets)]
    assert [np.concatenate(p).tolist() for p in zip(*parts)] == [w.tolist() for w in whole]


def test_a_large_table_still_teaches(spark):
    rows = spark.range(3000).select(F.concat(F.lit(SAMPLES["aa"]), F.col("id")).alias("text"), F.lit("aa").alias("lang"))
    learned = language.fit_language(rows, sample_rows=300).languages
    assert learned == ["aa"]


def test_codes_of_odd_vectors(spark):
    vectors = [(1, [1.0, -1.0]), (2, [1.0]), (3, []), (4, None), (5, [None, 1.0])]
    coded = spark.createDataFrame(vectors, "id long, vector array<double>").select("id", sign_code(F.col("vector")).alias("code"))
    assert {r["id"]: r["code"] for r in coded.collect()} == {1: 1, 2: 1, 3: 0, 4: None, 5: 2}
    assert nearest_codes(coded.limit(0), coded.limit(0)).count() == 0
    with pytest.raises(Exception, match="at most 64 values"):
        spark.createDataFrame([(1, [1.0] * 65)], "id long, vector array<double>").select(sign_code(F.col("vector"))).collect()
