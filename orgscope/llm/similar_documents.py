"""Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

Small and large sets are matched in different ways. Two sets of given sizes are similar if
and only if they share a subset of a fixed size, so small sets are entered under all such
subsets, and a set of the smaller size meeting one of the larger there is proof. Large sets have too many subsets; they are entered in
the inverted lists of their rarest shingles, as many as guarantee a meeting, and sets that
meet are compared in full. The boundary is the largest size at which subsets cost less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import packing
from orgscope.llm.corpus import documents
from orgscope.llm.linking import links_in_groups, matching
from orgscope.operators.components import connected_components
from orgscope.session import materialize, working_tables

SHINGLE_WORDS = 5
COUNTER_BITS = 20
SKETCH_BITS = 1024
COMPARE_COST = 3  # a set that has to be compared is read, sent and searched once more


def least_overlap(n: int, m: int) -> int:
    """How many elements sets of n and m must share for a similarity of 3/4."""
    return -(-3 * (n + m) // 7)


def partner_sizes(n: int) -> range:
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def listed(n: int) -> int:
    """How many of a set's first elements a similar set must meet, in any common order."""
    return n - -(-3 * n // 4) + 1


def subset_boundary() -> int:
    """The largest size up to which all subsets cost less than lists and comparisons."""
    n = 1
    while sum(comb(n + 1, least_overlap(n + 1, m)) for m in partner_sizes(n + 1)) <= listed(n + 1) + COMPARE_COST * (n + 1):
        n += 1
    return n


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COUNTER_BITS) - 1)).astype(np.int64)


def _sets(data: np.ndarray, offsets: np.ndarray, levels: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles, rare ones first: 6 bits of frequency, then 58 of the hash."""
    shingles, edges = packing.shingle_hashes(data, offsets, SHINGLE_WORDS)
    ranked = levels[_slot(shingles)] << np.uint64(58) | shingles >> np.uint64(6)
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        own = np.sort(ranked[a:b])
        out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return out


def _parities(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's elements falls on each bit, of which there are at least as many as elements.

    Two sets differ in no fewer elements than bits. With fewer bits than elements, unlike sets would hardly differ in more bits than like ones.
    """
    size = max(SKETCH_BITS, 1 << max(0, len(own) - 1).bit_length())
    return np.packbits(np.bincount((packing.mix(own) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).view(np.int64)


def _sketches(sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """The parities of each set folded to 1024 bits, and all of them where there are more."""
    parities = [_parities(s) for s in sets]
    folded = [np.bitwise_xor.reduce(p.reshape(-1, SKETCH_BITS // 64)) for p in parities]
    words = np.concatenate(folded) if folded else np.zeros(0, np.int64)
    short = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(words))
    return short, pa.array([p if len(p) > SKETCH_BITS // 64 else None for p in parities], pa.list_(pa.int64()))


def _sketch_distance(one: Column, other: Column) -> Column:
    """In how many bits two sketches differ."""
    return reduce(add, (F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SKETCH_BITS // 64)))


def _parity_distance(one: Column, other: Column) -> Column:
    """In how many bits the parities of two sets differ, the longer ones folded to the length of the others; null if either is."""

    def folded(x: Column, y: Column) -> Column:
        half = F.floor(F.size(x) / 2).cast("int")
        halves = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > F.size(y), halves).otherwise(x)

    bits = F.zip_with(folded(one, other), folded(other, one), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _frequency_levels(packed: DataFrame) -> np.ndarray:
    """How common shingles are, in 64 steps, from counters of fixed number over all documents.

    Shingles that share a counter look equally common. That only affects how long lists get:
    any order that all documents agree on finds every similar pair.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for table in packing.each_batch(parts):
            _, _, data, offsets = packing.open_batch(table)
            totals += np.bincount(_slot(packing.shingle_hashes(data, offsets, SHINGLE_WORDS)[0]), minlength=len(totals))
        blocks = [packing.pack_plain(x) for x in np.split(totals, 64)]
        yield pa.record_batch([pa.array(range(64), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        total = sum(packing.unpack_plain(b, np.int64) for b in table["counts"].to_pylist())
        return pa.table([table["block"].slice(0, 1), pa.array([packing.pack_plain(total)], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    rows = packed.mapInArrow(count, schema).groupBy("block").applyInArrow(add_up, schema).collect()
    if not rows:
        return np.zeros(1 << COUNTER_BITS, np.uint64)
    totals = np.concatenate([packing.unpack_plain(r["counts"], np.int64) for r in sorted(rows)])
    return np.minimum(63, np.log2(1 + totals) * 2).astype(np.uint64)


def _subset_keys(own: np.ndarray, light: int) -> tuple[list[int], list[int]]:
    """Keys under which a set meets every similar set, where the smaller of the two is a small one.

    First those for partners of its own size or more, then those for smaller partners.
    """
    n, keys = len(own), ([], [])
    values = packing.mix(own)
    for m in partner_sizes(n):
        if 0 < min(n, m) <= light:
            sizes = np.uint64(min(n, m) << 32 | max(n, m))
            keys[m < n].extend(int(values[list(c)].sum() ^ packing.mix(sizes[None])[0]) for c in combinations(range(n), least_overlap(n, m)))
    return keys


def _enter(packed: DataFrame, levels, light: int) -> DataFrame:
    """Each document's set: size, identity, subset keys, and the lists where it meets other documents."""
    bits = packing.bucket_bits(packed)

    def list_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        firsts = [packing.mix(s[: listed(len(s))]) if len(s) > light else s[:0] for s in sets]
        return np.concatenate(firsts), np.repeat(np.arange(len(sets)), [len(f) for f in firsts])

    def send(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            batch, _, data, offsets = packing.open_batch(table)
            keys, text = list_keys(_sets(data, offsets, levels.value))
            yield packing.window_rows(batch, keys, text, bits)

    def enter(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in packing.each_batch(parts):
            _, ids, data, offsets = packing.open_batch(table)
            sets = _sets(data, offsets, levels.value)
            keys, text = list_keys(sets)
            shared = packing.contains(packing.reply_keys(table, "shared"), keys)
            sizes = np.array([len(s) for s in sets], np.int64)
            remaining = sizes[text] - (np.arange(len(text)) - np.searchsorted(text, text))
            keys, edges = keys[shared].view(np.int64), np.r_[0, np.cumsum(np.bincount(text[shared], minlength=len(sets)))]
            subsets = [_subset_keys(s, light) if len(s) <= 4 * light // 3 else ([], []) for s in sets]
            columns = [
                pa.array(ids, mask=ids == packing.NO_ID),
                pa.array(sizes),
                pa.array(_identities(sets)),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys)),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(remaining[shared], pa.int32())),
                *(pa.array([np.array(k[i], np.uint64).view(np.int64) for k in subsets], pa.list_(pa.int64())) for i in range(2)),
                *_sketches(sets),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_id", "lists", "remaining", "as_smaller", "as_larger", "sketch", "parities"])

    replies = packing.shared_windows(packed.mapInArrow(send, packing.WINDOW_ROWS))
    return packing.with_replies(packed, replies).mapInArrow(
        enter, "doc_id long, n_shingles long, set_id long, lists array<long>, remaining array<int>, as_smaller array<long>, as_larger array<long>, sketch array<long>, parities array<long>"
    )


def _identities(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set; equal sets have equal ones."""
    return packing.mix(np.array([packing.mix(s).sum() + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def group_similar_documents(docs: DataFrame) -> DataFrame:
    """The group of every document, connected by links of similarity 0.75 or more.

    Reads ``doc_id`` and ``text``. Words are lower-cased in A to Z; a text of fewer than five is
    one shingle, and a null text or one without words has none and no links. Returns doc_id,
    n_shingles and component_id, the smallest doc_id of the group. Documents with equal sets are
    one node throughout, so copies add no pairs.
    """
    light = subset_boundary()
    with working_tables(docs.sparkSession):  # the packed texts are as large as the documents, and not needed later
        packed = packing.pack_documents(docs)
        levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(packed))
        sets = materialize(_enter(packed, levels, light), "shingle-sets", outlives=True)
    nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.first("parities").alias("parities"))
    nodes = materialize(nodes, "set-nodes")

    def read_sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            data, offsets = packing.text_bytes(part.column(0))
            for first, last in packing.slices(offsets, 1 << 20):
                own = offsets[first : last + 1]
                found = _sets(data[own[0] : own[-1]], own - own[0], levels.value)
                columns = [pa.array(_identities(found)), pa.array([packing.pack(s) for s in found], pa.binary())]
                yield pa.record_batch(columns, ["set_id", "elements"])

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(one, other):
            a, b = packing.unpack(a.as_buffer(), np.uint64), packing.unpack(b.as_buffer(), np.uint64)
            out.append(int(packing.contains(a, b).sum()) >= least_overlap(len(a), len(b)))
        return pa.array(out, pa.bool_())

    def verify(pairs: DataFrame) -> DataFrame:
        known = nodes.select("set_id", "size", "sketch")
        fit = pairs.join(known.toDF("a", "n", "s"), "a").join(known.toDF("b", "m", "t"), "b")
        apart = _sketch_distance(F.col("s"), F.col("t"))
        fit = fit.where("4 * least(n, m) >= 3 * greatest(n, m)").where(7 * apart <= F.col("n") + F.col("m"))
        # most pairs of large sets that have nothing but a passage in common only show by all their parities
        large = nodes.where("parities IS NOT NULL").select("set_id", "parities")
        fit = fit.select("a", "b", "n", "m").join(large.toDF("a", "p"), "a", "left").join(large.toDF("b", "q"), "b", "left")
        fit = fit.where(F.coalesce(7 * _parity_distance(F.col("p"), F.col("q")) <= F.col("n") + F.col("m"), F.lit(True)))
        fit = materialize(fit.select("a", "b"), "pairs-to-compare")

        def elements(side: str, name: str) -> DataFrame:
            wanted = fit.select(F.col(side).alias("set_id")).distinct()
            readers = nodes.join(wanted, "set_id", "left_semi").select("doc_id")
            texts = matching(docs.select("doc_id", "text"), readers, "doc_id").select("text")
            return texts.mapInArrow(read_sets, "set_id long, elements binary").toDF(side, name)

        both = fit.join(elements("a", "one"), "a").join(elements("b", "other"), "b")
        return both.where(similar("one", "other")).select("a", "b")

    entries = sets.select("set_id", "n_shingles", F.explode(F.arrays_zip("lists", "remaining")).alias("entry"))
    lists = entries.select(F.col("entry.lists").alias("key"), F.col("set_id").alias("id"), F.col("n_shingles").alias("size"), "entry.remaining")

    def fits(x: str, y: str) -> Column:
        """Whether two sets that first meet in this list can share enough from there on, and their sketches allow it."""
        sizes = F.col(f"{x}size") + F.col(f"{y}size")
        later = 7 * F.least(f"{x}remaining", f"{y}remaining") >= 3 * sizes
        return later & (7 * _sketch_distance(F.col(f"{x}sketch"), F.col(f"{y}sketch")) <= sizes)

    large = links_in_groups(lists, verify, fits, nodes.select(F.col("set_id").alias("id"), "sketch"))
    smaller, larger = (sets.select(F.explode(side).alias("key"), "set_id").distinct() for side in ("as_smaller", "as_larger"))
    # two sets of the larger size may share the subset and still be too different, so all are linked to one of the smaller size
    least = smaller.groupBy("key").agg(F.min("set_id").alias("b"))
    proven = smaller.unionByName(larger).join(least, "key").select(F.col("set_id").alias("a"), "b").where("a <> b")
    groups = connected_components(large.unionByName(proven)).withColumnRenamed("id", "set_id")
    labelled = nodes.join(groups, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component"), "doc_id")
    named = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = labelled.join(named, "component").select("set_id", "component_id")
    joined = sets.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_similar_documents(documents(spark, tables_dir))
