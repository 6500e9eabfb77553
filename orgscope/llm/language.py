"""Tell the language of texts with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import packing
from orgscope.llm.corpus import documents

SIZES = (2, 3, 4)
SLOT_BITS = 16
PIECE_BYTES = 1 << 18
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each n-gram slot and language a log-probability; the last slot counts nothing."""

    languages: list[str]
    priors: np.ndarray
    slots: np.ndarray


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the slot of the n-gram at every byte; those that leave a text get the last slot."""
    padded = np.r_[data, np.zeros(max(SIZES), np.uint8)].astype(np.uint32)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    code = padded[: len(data)].copy()
    for size in range(2, max(SIZES) + 1):
        code |= padded[size - 1 : size - 1 + len(data)] << np.uint32(8 * (size - 1))
        if size in SIZES:
            slots = ((code + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
            slots[left < size] = 1 << SLOT_BITS
            yield slots


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The n-gram slots of texts laid end to end, a bounded number of bytes at a time, and where each text's begin.

    A piece looks a few bytes ahead, so that cutting a long text loses no n-gram.
    """
    for start in range(0, len(data), PIECE_BYTES):
        end = min(start + PIECE_BYTES, len(data))
        ahead = min(end + max(SIZES) - 1, len(data))
        edges = np.clip(offsets, start, ahead) - start
        yield [slots[: end - start] for slots in _ngrams(data[start:ahead], edges)], np.minimum(edges, end - start)


def _texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Lower-cased texts, some at a time: first and last row, their bytes, and where each starts."""
    data, offsets = packing.text_bytes(pc.utf8_lower(column))
    for first, last in packing.slices(offsets, 1 << 18):
        own = offsets[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]


def fit_language(labelled: DataFrame, sample_rows: int = 50_000) -> LanguageModel:
    """Fit the model on ``text`` and ``lang``; rows where either is null teach nothing.

    Only about ``sample_rows`` of the others are used, chosen by a hash of their text; with fewer, all.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, sample_rows / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.xxhash64("text") < int(share * (1 << 64)) - (1 << 63))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for first, last, data, offsets in _texts(part.column(0)):
                languages = np.array(part.column(1).slice(first, last - first).to_pylist(), object)
                for language in set(languages):
                    total = totals.setdefault(language, np.zeros((1 << SLOT_BITS) + 2, np.int64))
                    total[-1] += int((languages == language).sum())
                for grams, edges in _pieces(data, offsets):
                    owner = np.repeat(np.arange(last - first), np.diff(edges))
                    for language in set(languages[owner]):
                        own = (languages == language)[owner]
                        for slots in grams:
                            totals[language][:-1] += np.bincount(slots[own], minlength=(1 << SLOT_BITS) + 1)
        for language, total in totals.items():
            slots = np.flatnonzero(total)
            columns = [pa.array([language] * len(slots)), pa.array(slots), pa.array(total[slots])]
            yield pa.record_batch(columns, ["lang", "slot", "n"])

    counts = rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    totals = np.zeros(((1 << SLOT_BITS) + 2, len(languages)))
    column = np.searchsorted(np.array(languages, object), np.array(counts["lang"].to_pylist(), object)) if languages else []
    totals[np.array(counts["slot"], np.int64), np.array(column, np.int64)] = np.array(counts["n"])
    smooth = totals[:-2] + 0.5
    logs = np.vstack([np.log(smooth / smooth.sum(axis=0)), np.zeros(len(languages))]).astype(np.float32)
    return LanguageModel(languages, np.log(totals[-1] / max(1.0, totals[-1].sum())), logs)


def tell_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each document's most probable language and that probability, from ``text`` alone.

    Returns doc_id, lang_pred and score. A null text, one without a letter, or a model that has
    learned no language gives ``und`` with score 0. The model goes to the executors once, as a
    broadcast of fixed size per language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in parts:
            names, scores = [], []
            known = [bool(own.languages) and t is not None and LETTER.search(t) is not None for t in part.column(1).to_pylist()]
            for first, last, data, offsets in _texts(part.column(1)):
                if own.languages:
                    logs = np.tile(own.priors, (last - first, 1))
                    for grams, edges in _pieces(data, offsets):
                        sums = np.zeros((edges[-1] + 1, len(own.languages)))
                        np.cumsum(sum(own.slots[slots] for slots in grams), axis=0, out=sums[1:])
                        logs += sums[edges[1:]] - sums[edges[:-1]]
                    chances = np.exp(logs - logs.max(axis=1, keepdims=True))
                    chances /= chances.sum(axis=1, keepdims=True)
                for i in range(last - first):
                    best = int(chances[i].argmax()) if known[first + i] else -1
                    names.append(own.languages[best] if best >= 0 else UNKNOWN)
                    scores.append(float(chances[i, best]) if best >= 0 else 0.0)
            yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def is_held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy on: a third of all, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told by a model that two thirds of them have taught."""
    docs = documents(spark, tables_dir)
    told = tell_language(docs, fit_language(docs.where(~is_held_out())))
    return told.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
