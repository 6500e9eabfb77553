"""Find near-copies: documents whose 5-word shingles have a Jaccard similarity of 0.85 or more.

Every shingle is hashed once, and a document keeps only its smallest hashes, its sketch. Two
documents that are near-copies share most of their sketches, so they meet in the inverted list
of a hash that both keep. How much the union's smallest hashes have in common estimates their
similarity, which rules out most pairs, and the full sets of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm import packing
from orgscope.llm.corpus import documents
from orgscope.llm.linking import links_in_groups, matching
from orgscope.operators.components import connected_components
from orgscope.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
RETAINED = 64
MISSED_LINKS = 1e-9  # the chance that a link's sketches have less in common than is asked for
PARITY_BITS = 1024


def least_shared(retained: int = RETAINED) -> int:
    """How many of the union's ``retained`` smallest hashes two near-copies share, but for ``MISSED_LINKS``."""
    share, chance, shared = SIMILAR_PERCENT / 100, 0.0, -1
    while chance <= MISSED_LINKS:
        shared += 1
        chance += comb(retained, shared) * share**shared * (1 - share) ** (retained - shared)
    return shared


def _distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 63-bit hashes."""
    hashes, edges = packing.shingle_hashes(data, offsets, SHINGLE_WORDS)
    hashes >>= np.uint64(1)
    for a, b in zip(edges[:-1], edges[1:]):
        own = np.sort(hashes[a:b])
        yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def _parities(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's hashes falls on each of 1024 bits."""
    return np.packbits(np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Each document's set size, the identity of its set, its smallest hashes in order, and its parities."""

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            data, offsets = packing.text_bytes(part.column(1))
            for first, last in packing.slices(offsets, 1 << 20):
                own = offsets[first : last + 1]
                sizes, names, sketches, parities = [], [], [], []
                for found in _distinct_shingles(data[own[0] : own[-1]], own - own[0]):
                    sizes.append(len(found))
                    names.append(xxhash.xxh3_128_digest(found.tobytes()))
                    sketches.append(found[:RETAINED].view(np.int64))
                    parities.append(_parities(found))
                columns = [
                    part.column(0).slice(first, last - first),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(parities, pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_name", "sketch", "parities"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_name binary, sketch array<long>, parities array<long>"
    )


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """The lists, as (key, id, size, alone), in which every two near-copies among ``nodes`` meet.

    A list holds the documents that keep one hash. Near-copies share at least a known part of
    their sketches, so each has to be entered only under its rarest hashes, one more than it may
    lack. What many documents share, such as a common passage, is thus seldom a list at all. ``alone`` counts the hashes that no other document
    keeps: the fewer, the less has been changed in a copy.
    """
    kept = nodes.select("id", "size", F.explode("sketch").alias("key"))
    lists = kept.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = kept.join(lists, "key").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("members", "key"))).alias("keys"))
    kept_hashes = F.least("size", F.lit(RETAINED))
    # sets that fit into their sketches, as their near-copies' do, are compared exactly
    whole = F.col("size") * 100 <= SIMILAR_PERCENT * RETAINED
    common = F.when(whole, F.ceil(F.col("size") * SIMILAR_PERCENT / 100)).otherwise(F.least(F.lit(least_shared()), kept_hashes))
    alone = kept_hashes - F.size("keys")
    entered = F.greatest(kept_hashes - common + 1 - alone, F.lit(0)).cast("int")
    entries = shared.select("id", "size", alone.alias("alone"), F.explode(F.slice("keys", 1, entered)).alias("entry"))
    return entries.select(F.col("entry.key").alias("key"), "id", "size", "alone")


def _may_link(n: Column, m: Column, p: Column, q: Column) -> Column:
    """Whether the sizes and parities of two sets allow a link.

    Sets that differ in d hashes differ in at most d parities, and in fewer once hashes fall on
    the same bits: in as many as expected then, or six standard deviations more.
    """
    apart = (n + m) * (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)
    expected = PARITY_BITS / 2 * (1 - F.exp(-2 * apart / PARITY_BITS)) + 3 * PARITY_BITS**0.5
    bits = [F.bit_count(p[i].bitwiseXOR(q[i])) for i in range(PARITY_BITS // 64)]
    return (F.least(n, m) * 100 >= F.greatest(n, m) * SIMILAR_PERCENT) & (sum(bits[1:], bits[0]) <= F.least(apart, expected))


def near_copies(docs: DataFrame) -> DataFrame:
    """Link documents with a similarity of 0.85 or more and keep the first of each linked group.

    Reads ``doc_id`` and ``text``. Words are lower-cased in A to Z; a text of fewer than five is
    one shingle, and a null text or one without words has none and no links. Returns doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to) and kept, whether that is the
    document itself. Rows that share a doc_id count as one document; a row without one has no
    component, and its ``kept`` is null. Documents with equal sets are one node throughout.
    """
    sketched = materialize(sketch_documents(docs), "sketches")
    named = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = named.groupBy("set_name").agg(
        F.min("doc_id").alias("id"), F.max("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.first("parities").alias("parities"))
    nodes = materialize(nodes, "distinct-sets")

    def read_sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            data, offsets = packing.text_bytes(part.column(1))
            for first, last in packing.slices(offsets, 1 << 20):
                own = offsets[first : last + 1]
                found = [packing.pack(s) for s in _distinct_shingles(data[own[0] : own[-1]], own - own[0])]
                yield pa.record_batch([part.column(0).slice(first, last - first), pa.array(found, pa.binary())], ["id", "elements"])

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(one, other):
            a, b = packing.unpack(a.as_buffer(), np.uint64), packing.unpack(b.as_buffer(), np.uint64)
            shared = int(packing.contains(a, b).sum())
            out.append(100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    def verify(pairs: DataFrame) -> DataFrame:
        known = nodes.select("id", "size", "parities", "sketch")
        met = pairs.join(known.toDF("a", "n", "p", "s"), "a").join(known.toDF("b", "m", "q", "t"), "b")
        met = met.where(_may_link(*map(F.col, "nmpq")))
        union = F.slice(F.array_sort(F.array_union("s", "t")), 1, RETAINED)
        estimate = F.size(F.array_intersect(F.array_intersect("s", "t"), union)) / F.size(union)
        likely = met.where(estimate >= least_shared() / RETAINED).select("a", "b")
        likely = materialize(likely, "pairs-to-compare")
        wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        elements = matching(docs.select("doc_id", "text"), wanted, "doc_id").mapInArrow(read_sets, "id long, elements binary")
        both = likely.join(elements.toDF("a", "one"), "a").join(elements.toDF("b", "other"), "b")
        return both.where(similar("one", "other")).select("a", "b")

    def possible(x: str, y: str) -> Column:
        return _may_link(*(F.col(side + name) for name in ("size", "parities") for side in (x, y)))

    least_changed = F.struct("alone", "id")
    links = links_in_groups(inverted_lists(nodes), verify, possible, nodes.select("id", "parities"), least_changed)
    groups = connected_components(links)
    classes = nodes.select("set_name", "id").join(groups, "id", "left").select("set_name", F.coalesce("component", "id").alias("component"))
    labelled = sketched.join(classes, "set_name", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    return labelled.select("doc_id", "n_shingles", component).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies of every document, and whether the document stays."""
    return near_copies(documents(spark, tables_dir))
