"""Remove passages of 50 words or more that an earlier document already has.

Every document is cut into non-overlapping reference blocks of 25 words. Any 50 words in a
row hold at least one whole block, so a repeated passage always shows as a 25-word window
somewhere that equals a block somewhere else. Every rolling 25-word window probes the
blocks; each hit is then extended in both directions, by comparing all 50-word windows
around it, to the full length over which the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import packing
from orgscope.llm.corpus import documents


class _Words:
    """The words of a batch as numbers, with rolling hashes over them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        hashes, self.text = packing.word_hashes(data, offsets)
        self.hashes = packing.RollingHash(hashes)
        self.first = np.searchsorted(self.text, np.arange(len(offsets)))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of so many words of one text start, and their hashes."""
        keys = self.hashes.windows(size)
        at = np.flatnonzero(self.text[: len(keys)] == self.text[size - 1 :]) if len(keys) else np.zeros(0, np.int64)
        return at, keys[at]


def _probe(packed: DataFrame, block: int, bits: int) -> DataFrame:
    """Each batch's distinct rolling windows, marked where they are blocks or occur in several documents."""
    kept = np.uint64(32 - bits if bits < 32 else 0)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            batch, _, data, offsets = packing.open_batch(table)
            words = _Words(data, offsets)
            at, keys = words.windows(block)
            keys = keys >> kept << kept
            order = np.argsort(keys)
            keys, at = keys[order], at[order]
            text = words.text[at]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            starts = np.flatnonzero(new)
            if len(starts):
                anchor = np.maximum.reduceat(((at - words.first[text]) % block == 0).astype(np.uint8), starts)
                several = np.minimum.reduceat(text, starts) < np.maximum.reduceat(text, starts)
            out = []
            for bucket, own in packing.by_bucket(keys[starts], bits):
                marks = np.packbits(np.r_[anchor[own], several[own]].astype(np.uint8)).tobytes()
                out.append((bucket, batch, packing.pack(keys[starts][own] >> kept), marks))
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["bucket", "batch", "keys", "marks"])

    def match(table: pa.Table) -> pa.Table:
        each = [packing.unpack(b, np.uint64) for b in table["keys"].to_pylist()]
        marks = [np.unpackbits(np.frombuffer(b, np.uint8), count=2 * len(k)) for b, k in zip(table["marks"].to_pylist(), each)]
        anchor = np.concatenate([m[: len(k)] for m, k in zip(marks, each)])
        several = np.concatenate([m[len(k) :] for m, k in zip(marks, each)])
        keys = np.concatenate(each)
        order = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        starts = np.flatnonzero(new)
        documents_ = np.diff(np.r_[starts, len(keys)]) + np.maximum.reduceat(several[order], starts)
        hit = np.empty(len(keys), bool)
        hit[order] = ((documents_ > 1) & (np.maximum.reduceat(anchor[order], starts) > 0))[np.cumsum(new) - 1]
        back, end = [], 0
        for batch, own in zip(table["batch"].to_pylist(), each):
            found = own[hit[end : (end := end + len(own))]]
            if len(found):
                back.append((batch, packing.pack(found << kept)))
        return pa.table([pa.array([r[i] for r in back], t) for i, t in enumerate((pa.int64(), pa.binary()))], ["batch", "hits"])

    sent = packed.mapInArrow(rows, "bucket int, batch long, keys binary, marks binary")
    return sent.groupBy("bucket").applyInArrow(match, "batch long, hits binary")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word covered by a ``window``-word sequence that starts in a document with a smaller doc_id.

    Reads ``doc_id`` and ``text`` (null: no words) and returns doc_id, n_words, n_removed and
    kept_text, the kept words joined by single spaces. Windows are judged on the input, not on
    what is left. Rows that share a doc_id do not remove each other's words; a null doc_id
    counts as larger than any other.
    """
    block = window // 2
    packed = packing.pack_documents(docs)
    bits = packing.bucket_bits(packed)
    kept = np.uint64(32 - bits if bits < 32 else 0)

    def extend(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            hits = packing.reply_keys(table, "hits")
            if not len(hits):
                continue
            batch, ids, data, offsets = packing.open_batch(table)
            words = _Words(data, offsets)
            at, keys = words.windows(block)
            found = at[packing.found_in(hits, keys >> kept << kept)]
            near = packing.covered(np.maximum(found - (window - block), 0), window - block + 1, len(words.text))
            at = np.flatnonzero(near[: max(0, len(near) - window + 1)])
            at = at[words.text[at] == words.text[at + window - 1]]
            yield packing.window_rows(batch, words.hashes.spans(at, at + window), ids[words.text[at]], bits)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            _, ids, data, offsets = packing.open_batch(table)
            later, mixed = packing.reply_keys(table, "later"), packing.reply_keys(table, "mixed")
            words = _Words(data, offsets)
            gone = np.zeros(len(words.text), bool)
            if len(later) or len(mixed):
                at, keys = words.windows(window)
                gone = packing.covered(at[packing.starts_earlier(keys, ids[words.text[at]], later, mixed)], window, len(gone))
            removed = np.r_[0, np.cumsum(gone)][words.first]
            raw, texts = data.tobytes(), []
            for i in range(len(ids)):
                own = raw[offsets[i] : offsets[i + 1]].split()
                if removed[i + 1] > removed[i]:
                    own = [own[j] for j in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]])]
                texts.append(b" ".join(own))
            columns = [pa.array(ids, mask=ids == packing.NO_ID), pa.array(np.diff(words.first)), pa.array(np.diff(removed))]
            yield pa.record_batch([*columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    hit = packing.with_replies(packed, _probe(packed, block, bits))
    replies = packing.earlier_windows(hit.mapInArrow(extend, packing.WINDOW_ROWS))
    return packing.with_replies(packed, replies).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, with a digest of the words kept."""
    kept = remove_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
