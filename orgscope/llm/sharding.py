"""Assign documents to shards by descending a weighted hash tree: region, rack, shard.

At every level each child draws ``-ln(u) / weight`` from a hash of the document's
key and the child's name, and the lowest draw wins. A child's share is therefore its
weight's share, and a changed weight only changes draws of that child: rows move into
or out of the subtrees whose weight changed and nowhere else. A shard that joins as a
region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgscope.llm.corpus import documents


@dataclass(frozen=True)
class Leaf:
    """One shard, where it stands in the tree, and its relative capacity."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> list[Leaf]:
    """Equal shards, filled rack by rack and region by region."""
    return [Leaf(s // (shards_per_rack * racks_per_region), s // shards_per_rack, s) for s in range(shards)]


def with_new_region(tree: Sequence[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, in a region of its own."""
    region, rack, shard = (max(values) + 1 for values in zip(*((x.region, x.rack, x.shard) for x in tree)))
    return [*tree, Leaf(region, rack, shard, weight)]


def _children(level: dict[int, dict[int, float]]) -> Column:
    """The tree's nodes at one level, each with the names and weights of its children."""
    entries = []
    for node, weights in level.items():
        entries += [F.lit(node), F.array(*(F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in weights.items()))]
    return F.create_map(*entries)


def _lowest_draw(key: Column, level: str, children: Column) -> Column:
    """The child with the lowest weighted draw."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), child["name"], key), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def place(key: Column, tree: Sequence[Leaf]) -> Column:
    """The shard of a key; all null keys share one shard."""
    regions: dict[int, float] = defaultdict(float)
    racks: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[int, dict[int, float]] = defaultdict(dict)
    for leaf in tree:
        regions[leaf.region] += leaf.weight
        racks[leaf.region][leaf.rack] += leaf.weight
        shards[leaf.rack][leaf.shard] = leaf.weight
    node = F.lit(0)
    for name, level in (("region", {0: regions}), ("rack", racks), ("shard", shards)):
        node = _lowest_draw(key, name, F.element_at(_children(level), node))
    return node.cast("int")


def assign_shards(docs: DataFrame, tree: Sequence[Leaf], grown: Sequence[Leaf], blocks: int = 256) -> DataFrame:
    """Shard, slot within the shard, and shard under the ``grown`` tree, for each document.

    Reads ``doc_id`` and ``text`` and returns doc_id, size (UTF-8 bytes of the text plus
    16), text_crc32, law, shard, slot and grown_shard. A null text has no bytes and the
    checksum of an empty one. Slots count from 0 without gaps: each shard is cut into
    ``blocks`` hash blocks, whose sizes give every block its first slot, so no task has
    to number a whole shard. Repeated rows go to the same shard under slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    block = F.pmod(F.xxhash64(F.lit("slot"), F.col("doc_id")), F.lit(blocks)).alias("block")
    shard = place(F.col("doc_id"), tree).alias("shard")
    placed = rows.select("*", shard, place(F.col("doc_id"), grown).alias("grown_shard"), block)
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.select(shard, block).groupBy("shard", "block").count()
    first = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    order = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return placed.join(first, ["shard", "block"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("first_slot") + F.row_number().over(order) - 1).alias("slot"),
        "grown_shard",
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 40 equal shards in 4 regions, and where they would go with one shard more."""
    tree = even_tree(40)
    return assign_shards(documents(spark, tables_dir), tree, with_new_region(tree))
