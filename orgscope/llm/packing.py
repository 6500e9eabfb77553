"""Texts in batches: hashing whole batches with numpy, and exchanging sorted hashes compactly.

Finding repeated passages means comparing every position of every text. One Spark row per
position would cost many times the text itself, so documents are packed into batches of a
few megabytes, each batch computes its hashes as arrays, and sends each hash bucket one
row holding the batch's sorted distinct hashes. Because a batch sends a hash once, however
many copies it holds, a passage found in a third of all documents is no hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import materialize

BATCH_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    def accumulate(base: int) -> np.ndarray:
        factors = np.full(1 << log_size, base % (1 << 64), np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return accumulate(BASE), accumulate(pow(BASE, -1, 1 << 64))


class RollingHash:
    """Hashes of any spans of a sequence of 64-bit values: equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers(max(16, math.ceil(math.log2(len(values) + 2))))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` values from each position that has so many."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n] + np.uint64(size))


#: A random 64-bit value for every byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of texts laid end to end, and the index of each word's text."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of texts laid end to end, and the index of its text."""
    hashes, text = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in slices(offsets, 1 << 19):
        own = offsets[first : last + 1]
        part = data[own[0] : own[-1]]
        starts, ends, owner = word_spans(part, own - own[0])
        hashes.append(RollingHash(BYTE_VALUES[part]).spans(starts, ends))
        text.append(owner + first)
    return np.concatenate(hashes), np.concatenate(text)


_SMALL_LETTERS = np.arange(256, dtype=np.uint8)
_SMALL_LETTERS[65:91] += 32


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` words of texts laid end to end, and where each text's begin.

    A to Z are lower-cased. A text with fewer words is one run, and one without words has none.
    """
    hashes, text = word_hashes(_SMALL_LETTERS[data], offsets)
    first = np.searchsorted(text, np.arange(len(offsets)))
    counts = np.diff(first)
    sizes = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    edges = np.r_[0, np.cumsum(sizes)]
    at = np.arange(edges[-1]) - np.repeat(edges[:-1] - first[:-1], sizes)
    return RollingHash(hashes).spans(at, np.minimum(at + words, np.repeat(first[1:], sizes))), edges


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column laid end to end, and where each text starts (and the last ends)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each, so that their arrays stay in the processor's cache."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def pack(values: np.ndarray) -> bytes:
    """Sorted unsigned integers, as compressed differences laid out byte by byte."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(blob: bytes, dtype: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(blob), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.cumsum(np.ascontiguousarray(raw.reshape(size, -1).T).view(dtype).ravel(), dtype=dtype)


def pack_plain(values: np.ndarray) -> bytes:
    """Integers in any order, compressed byte by byte."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack_plain(blob: bytes, dtype: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(blob), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents as a written table of batches: batch, ids, lengths in bytes, and the compressed texts.

    A batch closes once it holds ``BATCH_BYTES``; a longer text has a batch of its own. Null
    texts are empty. Writing the table fixes which batch a document is in, so tasks that are
    run again agree.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            lengths = [len(t) for t in texts]
            blob = zstandard.compress(b"".join(texts), 3)
            columns = [[(task << 32) + number], [ids], [lengths], [blob]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["batch", "ids", "lengths", "texts"])

        for part in parts:
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                ids.append(doc)
                texts.append(text or b"")
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield close()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    packed = docs.select("doc_id", "text").mapInArrow(batches, "batch long, ids array<long>, lengths array<long>, texts binary")
    return materialize(packed, "packed-texts")


#: Stands for a null document id, which sorts after all others.
NO_ID = np.iinfo(np.int64).max


def open_batch(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The one batch in a table: its number, document ids (null: ``NO_ID``), bytes, and where each text starts."""
    lengths = table["lengths"][0].values.to_numpy(zero_copy_only=False)
    data = np.frombuffer(zstandard.decompress(table["texts"][0].as_py()), np.uint8)
    ids = table["ids"][0].values.fill_null(NO_ID).to_numpy(zero_copy_only=False)
    return table["batch"][0].as_py(), ids, data, np.r_[0, np.cumsum(lengths)]


def each_batch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for part in parts:
        table = pa.Table.from_batches([part])
        for i in range(len(table)):
            yield table.slice(i, 1)


def bucket_bits(packed: DataFrame) -> int:
    """How many leading hash bits name a bucket, so that a bucket holds about two batches' worth."""
    return max(6, math.ceil(math.log2(max(1, packed.count() / 2))))


def by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted 64-bit keys that have any, each with its slice."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.r_[0, edges, len(keys)]
    for bucket in np.flatnonzero(np.diff(edges)):
        yield int(bucket), slice(edges[bucket], edges[bucket + 1])


def with_replies(packed: DataFrame, replies: DataFrame) -> DataFrame:
    """Each batch with what buckets sent back to it: every column of ``replies`` gathered into a list."""
    columns = [c for c in replies.columns if c != "batch"]
    gathered = replies.groupBy("batch").agg(*(F.collect_list(c).alias(c) for c in columns))
    return packed.join(gathered, "batch", "left")


def reply_keys(table: pa.Table, column: str) -> np.ndarray:
    """All 64-bit keys sent back to a batch in one column, sorted."""
    blobs = table[column][0].as_py() or []
    return np.sort(np.concatenate([unpack(b, np.uint64) for b in blobs])) if blobs else np.zeros(0, np.uint64)


def contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    at = np.searchsorted(keys, values)
    return keys[np.minimum(at, len(keys) - 1)] == values


def found_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """As ``contains``, for a whole batch's values in no order: looking each up by its hash is faster than searching."""
    return pc.is_in(pa.array(values), value_set=pa.array(keys)).to_numpy(zero_copy_only=False)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``length`` from one of the starts."""
    steps = np.bincount(starts, minlength=size) - np.bincount(starts + length, minlength=size + 1)[:size]
    return np.cumsum(steps) > 0


WINDOW_ROWS = "bucket int, batch long, keys binary, docs binary, several binary"


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each group starts in it, and each place's group."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def least_documents(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each key, the smallest document id that any equal key has."""
    if not len(keys):
        return docs
    order, starts, group = _groups(keys)
    least = np.empty_like(docs)
    least[order] = np.minimum.reduceat(docs[order], starts)[group]
    return least


def window_rows(batch: int, keys: np.ndarray, docs: np.ndarray, bits: int) -> pa.RecordBatch:
    """A batch's windows for ``earlier_windows``: a row per bucket with the distinct keys, the
    smallest document id of each in the batch, and whether other documents there have it too."""
    if len(keys):
        order, starts, _ = _groups(keys)
        keys, docs = keys[order][starts], docs[order]
        docs, most = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
    else:
        most = docs
    rows = [(b, pack(keys[s]), pack_plain(docs[s]), np.packbits(docs[s] < most[s]).tobytes()) for b, s in by_bucket(keys, bits)]
    columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([batch] * len(rows), pa.int64())]
    columns += [pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3)]
    return pa.record_batch(columns, ["bucket", "batch", "keys", "docs", "several"])


def earlier_windows(windows: DataFrame) -> DataFrame:
    """Which windows also start in a document with a smaller id, for rows of ``window_rows``.

    Replies to each batch with two lists of keys: ``later``, where another batch has a smaller
    id than all its documents, and ``mixed``, where its own documents have to be compared.
    """

    def compare(table: pa.Table) -> pa.Table:
        each = [unpack(b, np.uint64) for b in table["keys"].to_pylist()]
        sizes = [len(k) for k in each]
        docs = np.concatenate([unpack_plain(b, np.int64) for b in table["docs"].to_pylist()])
        several = np.concatenate(
            [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(table["several"].to_pylist(), sizes)]
        ).astype(bool)
        later = least_documents(np.concatenate(each), docs) < docs
        mixed, back, end = several & ~later, [], 0
        for batch, keys in zip(table["batch"].to_pylist(), each):
            own = slice(end, end := end + len(keys))
            if later[own].any() or mixed[own].any():
                back.append((batch, pack(keys[later[own]]), pack(keys[mixed[own]])))
        types = (pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[i] for r in back], t) for i, t in enumerate(types)], ["batch", "later", "mixed"])

    return windows.groupBy("bucket").applyInArrow(compare, "batch long, later binary, mixed binary")


def shared_windows(windows: DataFrame) -> DataFrame:
    """Replies to each batch with its keys that more than one document has, for rows of ``window_rows``."""

    def compare(table: pa.Table) -> pa.Table:
        each = [unpack(b, np.uint64) for b in table["keys"].to_pylist()]
        several = np.concatenate(
            [np.unpackbits(np.frombuffer(b, np.uint8), count=len(k)) for b, k in zip(table["several"].to_pylist(), each)]
        )
        order, starts, group = _groups(np.concatenate(each))
        shared = np.empty(len(order), bool)
        shared[order] = (np.diff(np.r_[starts, len(order)]) + np.maximum.reduceat(several[order], starts) > 1)[group]
        back, end = [], 0
        for batch, keys in zip(table["batch"].to_pylist(), each):
            found = keys[shared[end : (end := end + len(keys))]]
            if len(found):
                back.append((batch, pack(found)))
        return pa.table([pa.array([r[i] for r in back], t) for i, t in enumerate((pa.int64(), pa.binary()))], ["batch", "shared"])

    return windows.groupBy("bucket").applyInArrow(compare, "batch long, shared binary")


def starts_earlier(keys: np.ndarray, docs: np.ndarray, later: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """Which of a batch's windows start in a document with a smaller id, from the replies to the batch."""
    found = found_in(later, keys)
    own = np.flatnonzero(found_in(mixed, keys))
    found[own] = least_documents(keys[own], docs[own]) < docs[own]
    return found
