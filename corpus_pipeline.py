"""Turn raw documents into a deduplicated, weighted and tokenized training corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), where docs is what
the step before it kept, and returns documents again; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm.bpe import encode_documents, read_vocabulary
from orgscope.llm.corpus import DOCUMENT_COLUMNS, documents, ship_package
from orgscope.llm.language import UNKNOWN, fit_language, tell_language
from orgscope.llm.linking import matching
from orgscope.llm.mixing import mix_documents
from orgscope.llm.repeated_lines import remove_repeated_lines
from orgscope.llm.similar_documents import group_similar_documents
from orgscope.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, such as those without a letter."""
    ship_package(spark)
    told = tell_language(docs, fit_language(docs)).where(F.col("lang_pred") == UNKNOWN)
    return matching(docs, materialize(told.select("doc_id"), "unknown-language"), "doc_id", among=False)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; a document with no other lines goes."""
    kept = remove_repeated_lines(docs).where("n_removed = 0 OR trim(kept_text) <> ''")
    columns = {c: F.col(f"doc.{c}") for c in DOCUMENT_COLUMNS}
    columns |= {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return kept.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    ship_package(spark)
    others = group_similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return matching(docs, materialize(others, "near-duplicates"), "doc_id", among=False)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of the words."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ship_package(spark)
    return encode_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = documents(spark, tables_dir).select(*DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
