"""Remove byte strings of 50 bytes or more that an earlier document already has.

Strings are matched by hashes, of which a sample is exchanged first. Every stretch of 31
neighbouring 20-byte strings is named by the smallest hash among them, a choice that depends
on those bytes alone and so is the same wherever they occur. Names are grouped in Spark's
shuffle, each with a digest of all the bytes it speaks for. A name found in one document only
rules out every 50-byte string under it. Where all digests of a name agree, they stand for its
strings in a second exchange, and only where they differ are 50-byte hashes compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import packing
from orgscope.llm.corpus import documents

NAME_BYTES = 20
SLICE_BYTES = 1 << 19
WHOLE = np.uint64(0xA5A5A5A5A5A5A5A5)


@dataclass
class _Runs:
    """Neighbouring windows of one text that share a sampled name."""

    starts: np.ndarray
    ends: np.ndarray  # after the last window's start
    names: np.ndarray
    digests: np.ndarray  # of all bytes that the run's windows cover
    text: np.ndarray
    hashes: packing.RollingHash
    base: int  # where the slice begins in the batch

    def window_starts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every window start of the chosen runs, and the run of each."""
        sizes = (self.ends - self.starts)[chosen]
        run = np.repeat(np.flatnonzero(chosen), sizes)
        return np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.starts[run], run


def _sample(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[_Runs]:
    """The runs of a batch, some documents at a time, so that arrays stay in the processor's cache."""
    stretch = window - NAME_BYTES + 1
    for first, last in packing.slices(offsets, SLICE_BYTES):
        base, own = int(offsets[first]), offsets[first : last + 1] - offsets[first]
        hashes = packing.RollingHash(packing.BYTE_VALUES[data[base : offsets[last]]])
        least, reach = hashes.windows(NAME_BYTES), 1
        while reach < stretch and len(least):
            step = min(reach, stretch - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        if len(least):
            new = np.ones(len(least), bool)
            new[1:] = least[1:] != least[:-1]
            new[own[:-1][own[:-1] < len(least)]] = True
            starts = np.flatnonzero(new)
            text = np.searchsorted(own, starts, side="right") - 1
            ends = np.minimum(np.r_[starts[1:], len(least)], own[text + 1] - window + 1)
            whole = ends > starts
            starts, ends, text = starts[whole], ends[whole], text[whole]
            digests = hashes.spans(starts, ends + window - 1)
            yield _Runs(starts, ends, least[starts], digests, text + first, hashes, base)


def _shared_samples(packed: DataFrame, window: int, bits: int) -> DataFrame:
    """Replies to each batch with the sampled names that several documents have.

    ``whole`` are those whose texts agree over all bytes they speak for, ``split`` the others.
    """
    kept = np.uint64(32 - bits if bits < 32 else 0)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            batch, _, data, offsets = packing.open_batch(table)
            runs = [(r.names >> kept << kept, r.digests, r.text) for r in _sample(data, offsets, window)]
            if not runs:
                continue
            names, digests, text = (np.concatenate(x) for x in zip(*runs))
            order = np.argsort(names, kind="stable")
            names, digests, text = names[order], (digests[order] >> np.uint64(32)).astype(np.uint32), text[order]
            new = np.ones(len(names), bool)
            new[1:] = names[1:] != names[:-1]
            starts = np.flatnonzero(new)
            several = np.minimum.reduceat(text, starts) < np.maximum.reduceat(text, starts)
            differ = np.minimum.reduceat(digests, starts) < np.maximum.reduceat(digests, starts)
            names, digests, out = names[starts], digests[starts], []
            for bucket, own in packing.by_bucket(names, bits):
                marks = np.packbits(np.r_[several[own], differ[own]]).tobytes()
                out.append((bucket, batch, packing.pack(names[own] >> kept), digests[own].tobytes(), marks))
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate(types)]
            yield pa.record_batch(columns, ["bucket", "batch", "names", "digests", "marks"])

    def merge(table: pa.Table) -> pa.Table:
        each = [packing.unpack(b, np.uint64) for b in table["names"].to_pylist()]
        marks = [np.unpackbits(np.frombuffer(b, np.uint8), count=2 * len(k)) for b, k in zip(table["marks"].to_pylist(), each)]
        several = np.concatenate([m[: len(k)] for m, k in zip(marks, each)])
        differ = np.concatenate([m[len(k) :] for m, k in zip(marks, each)])
        digests = np.concatenate([np.frombuffer(b, np.uint32) for b in table["digests"].to_pylist()])
        names = np.concatenate(each)
        order = np.argsort(names, kind="stable")
        new = np.ones(len(names), bool)
        new[1:] = names[order][1:] != names[order][:-1]
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        shared = np.diff(np.r_[starts, len(names)]) + np.maximum.reduceat(several[order], starts) > 1
        split = np.minimum.reduceat(digests[order], starts) < np.maximum.reduceat(digests[order], starts)
        split |= np.maximum.reduceat(differ[order], starts) > 0
        whole_, split_ = np.empty(len(names), bool), np.empty(len(names), bool)
        whole_[order], split_[order] = (shared & ~split)[group], (shared & split)[group]
        back, end = [], 0
        for batch, own in zip(table["batch"].to_pylist(), each):
            at = slice(end, end := end + len(own))
            if whole_[at].any() or split_[at].any():
                back.append((batch, packing.pack(own[whole_[at]] << kept), packing.pack(own[split_[at]] << kept)))
        types = (pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[i] for r in back], t) for i, t in enumerate(types)], ["batch", "whole", "split"])

    sent = packed.mapInArrow(rows, "bucket int, batch long, names binary, digests binary, marks binary")
    return sent.groupBy("bucket").applyInArrow(merge, "batch long, whole binary, split binary")


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every byte covered by a ``window``-byte string that starts in a document with a smaller doc_id.

    Reads ``doc_id`` and ``text`` as UTF-8 (null: empty) and returns doc_id, n_bytes, n_removed,
    n_spans (how many stretches were removed) and kept, the remaining bytes. Strings never run
    across documents and are judged on the input, not on what is left. Rows that share a doc_id
    do not remove each other's bytes; a null doc_id counts as larger than any other.
    """
    packed = packing.pack_documents(docs)
    bits = packing.bucket_bits(packed)
    kept = np.uint64(32 - bits if bits < 32 else 0)

    def to_compare(table: pa.Table, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[_Runs, ...]]:
        """The strings to compare: runs by their digests, single windows by their hashes."""
        whole, split = packing.reply_keys(table, "whole"), packing.reply_keys(table, "split")
        if not len(whole) and not len(split):
            return
        for runs in _sample(data, offsets, window):
            names = runs.names >> kept << kept
            agreed = np.flatnonzero(packing.contains(whole, names))
            starts, run = runs.window_starts(packing.contains(split, names))
            yield runs, agreed, runs.digests[agreed] ^ WHOLE, starts, run, runs.hashes.spans(starts, starts + window)

    def send(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            batch, ids, data, offsets = packing.open_batch(table)
            keys, docs_ = [], []
            for runs, agreed, digests, _, run, hashes in to_compare(table, data, offsets):
                keys += [digests, hashes]
                docs_ += [ids[runs.text[agreed]], ids[runs.text[run]]]
            if keys:
                yield packing.window_rows(batch, np.concatenate(keys), np.concatenate(docs_), bits)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            _, ids, data, offsets = packing.open_batch(table)
            later, mixed = packing.reply_keys(table, "later"), packing.reply_keys(table, "mixed")
            steps = np.zeros(len(data) + 1, np.int32)
            if len(later) or len(mixed):
                keys, docs_, spans = [], [], []
                for runs, agreed, digests, starts, run, hashes in to_compare(table, data, offsets):
                    keys += [digests, hashes]
                    docs_ += [ids[runs.text[agreed]], ids[runs.text[run]]]
                    spans += [np.stack([runs.starts[agreed], runs.ends[agreed] + window - 1]) + runs.base]
                    spans += [np.stack([starts, starts + window]) + runs.base]
                if keys:
                    gone = packing.starts_earlier(np.concatenate(keys), np.concatenate(docs_), later, mixed)
                    begin, end = np.concatenate(spans, axis=1)[:, gone]
                    np.add.at(steps, begin, 1)
                    np.add.at(steps, end, -1)
            gone = np.cumsum(steps[:-1]) > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            first[inner] = gone[inner]
            removed, spans_ = (np.r_[0, np.cumsum(x)][offsets] for x in (gone, first))
            left = data[~gone].tobytes()
            ends = offsets - removed
            texts = [left[ends[i] : ends[i + 1]] for i in range(len(ids))]
            columns = [pa.array(ids, mask=ids == packing.NO_ID), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans_))]
            yield pa.record_batch([*columns, pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    shared = _shared_samples(packed, window, bits)
    sampled = packing.with_replies(packed, shared)
    replies = packing.earlier_windows(sampled.mapInArrow(send, packing.WINDOW_ROWS))
    return packing.with_replies(sampled, replies).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def deduplicate_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat an earlier one, with a digest of the bytes kept."""
    kept = remove_repeated_bytes(documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
