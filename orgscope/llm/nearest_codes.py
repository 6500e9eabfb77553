"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into four 16-bit segments, each with an index of its own. A query looks up
segment values at distance 0, then 1, and so on. After radius r every code closer than
``4 * (r + 1)`` has been met in at least one segment (else all four would differ by more
than r), so a query is finished once it has k codes verified below that distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgscope.llm.corpus import embeddings
from orgscope.session import materialize

SEGMENTS = 4
SEGMENT_BITS = 16
CODE_BITS = SEGMENTS * SEGMENT_BITS


def sign_code(vector: Column) -> Column:
    """A 64-bit code with a bit set for each positive value; null for a null vector.

    Null and missing values count as not positive. Vectors of more than 64 values fail, as a code
    would leave out some of them.
    """
    bits = [
        F.when(F.get(vector, F.lit(i)) > 0, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))
        for i in range(CODE_BITS)
    ]
    code = bits[0]
    for bit in bits[1:]:
        code = code.bitwiseOR(bit)
    too_long = F.raise_error(F.lit(f"a code holds vectors of at most {CODE_BITS} values"))
    return F.when(F.size(vector) > CODE_BITS, too_long.cast("long")).when(vector.isNotNull(), code.cast("long"))


def _segments(code: Column) -> Column:
    mask = F.lit((1 << SEGMENT_BITS) - 1)
    return F.array(
        *(F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND(mask).cast("int") for i in range(SEGMENTS))
    )


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, first_radius: int = 2) -> DataFrame:
    """The k rows of ``codes`` nearest to each row of ``queries`` by Hamming distance, itself left out.

    Both have ``id`` and a 64-bit ``code``; rows with a null id or code take no part. Ties go
    to the smaller id. Returns query_id, rank (from 1), id and distance; a query has fewer than
    k rows only if there are fewer other ids. Equal codes are searched once: the index keeps
    the k + 1 smallest ids of each distinct code, which is all that any answer can use. The
    search begins with all segment values up to ``first_radius``, as few queries end sooner.
    """
    spark = codes.sparkSession
    smallest = Window.partitionBy("code").orderBy("id")
    index = (
        codes.select("id", "code").where("id IS NOT NULL AND code IS NOT NULL").distinct()
        .withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    index = materialize(index, "code-index")
    lists = index.select("code", "ids", F.posexplode(_segments(F.col("code"))).alias("segment", "value"))
    pending = materialize(
        queries.select(F.col("id").alias("query_id"), F.col("code").alias("query_code"))
        .where("query_id IS NOT NULL AND query_code IS NOT NULL").distinct(), "code-queries")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    found, answers = None, []
    for radius in range(first_radius, SEGMENT_BITS + 1):
        least = 0 if radius == first_radius else radius
        masks = F.expr(f"filter(sequence(0, {(1 << SEGMENT_BITS) - 1}), x -> bit_count(x) BETWEEN {least} AND {radius})")
        probes = pending.select("query_id", "query_code", F.posexplode(_segments(F.col("query_code"))).alias("segment", "own"))
        probes = probes.select("query_id", "query_code", "segment", "own", F.explode(masks).alias("mask"))
        probes = probes.withColumn("value", F.col("own").bitwiseXOR(F.col("mask"))).drop("own", "mask")
        met = probes.join(lists.hint("shuffle_hash"), ["segment", "value"]).select(
            "query_id", "query_code", F.bit_count(F.col("code").bitwiseXOR(F.col("query_code"))).alias("distance"),
            F.explode("ids").alias("id"),
        ).where("id <> query_id")
        met = met if found is None else met.unionByName(found.join(pending.select("query_id"), "query_id", "left_semi").select(met.columns))
        ranked = met.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = materialize(ranked, "code-neighbours")
        covered = SEGMENTS * (radius + 1)
        done = found.where((F.col("rank") == k) & (F.col("distance") < covered)).select("query_id")
        if radius < SEGMENT_BITS:
            answers.append(found.join(done, "query_id", "left_semi"))
            pending = materialize(pending.join(done, "query_id", "left_anti"), "code-queries")
            if pending.isEmpty():
                break
        else:
            answers.append(found)
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result.select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors, by sign code, of every vector whose id is divisible by 50."""
    codes = embeddings(spark, tables_dir).select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    codes = materialize(codes, "sign-codes")
    return nearest_codes(codes, codes.where(F.col("id") % 50 == 0))
