"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (a, b), named by its smallest id, as (id, component).

    Each pass hangs all neighbours of an id on the smallest among them, first the larger
    ones and then the smaller ones, until only stars are left. Passes grow with the
    logarithm of the longest chain, and every pass is written, so none is computed twice.
    """

    def hang(pairs: DataFrame, both: bool) -> DataFrame:
        near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else pairs
        least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = near.join(least, "a")
        if both:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        others = moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    larger_first = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = materialize(larger_first, "links")
    before = state(pairs)
    while before[0]:
        pairs = materialize(hang(hang(pairs, both=True), both=False), "links")
        now = state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
