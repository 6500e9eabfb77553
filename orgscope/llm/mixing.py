"""Mix sources to target weights, counted in words.

Sources share the corpus's total size by weight, but none may be repeated more than a
given number of times; what a capped source leaves over goes to the others by weight.
Each source's documents are put in a hash-random order, running totals of their sizes
are taken, and the source is cut exactly where its budget is spent, after as many whole
repeats as the budget holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgscope.llm.corpus import DOCUMENT_COLUMNS, WORD, documents

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's share of the total, from one row (source, source_size) per source.

    Sources take the weights in turn, in code-point order with null last. The level at
    which shares settle is found in closed form: with sources ordered by how soon they
    reach their cap, the first one that stays below it fixes the level for the rest.
    Returns source, number (its place in the order), source_size and target.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.select("source", "source_size", number.alias("number"))
    ranked = ranked.withColumn("weight", F.get(turn, F.col("number") % len(weights)))
    ranked = ranked.withColumn("cap", F.col("source_size") * float(max_repeats))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    leveled = ranked.withColumn("level", level)
    settled = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    leveled = leveled.withColumn("settled", F.max(settled).over(everything))
    share = F.least(F.col("cap"), F.coalesce("settled", F.lit(float("inf"))) * F.col("weight"))
    return leveled.select("source", "number", "source_size", share.alias("target"))


def take_words(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    blocks: int = 1024,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads ``doc_id``, ``source`` and ``text`` (null: no words). Returns one row per input
    row with ``doc`` (all its columns), size, source_size, target and taken. Sources are
    ordered by a hash of doc_id and ``seed``, so reruns agree; ``blocks`` ranges of that
    hash per source are totalled first, which lets every range be summed up on its own.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
        F.floor((order / float(1 << 63) + 1) * (blocks / 2)).alias("block"),
    )
    totals = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    plan = plan.select("s.source", "block", "start", "source_size", "target")
    joined = rows.alias("r").join(
        plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.block") == F.col("p.block"))
    )
    inside = Window.partitionBy("r.source", "r.block").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.floor(F.col("target") + 1e-6)
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - repeats * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    taken = (repeats * F.col("size") + last).cast("long")
    return joined.select("doc", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of documents.

    A document cut by its source's budget ends with a copy of only its first words, joined
    by single spaces; a document without words, or not taken at all, has no row.
    """
    taken = take_words(docs, **options).where("taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    rows = taken.withColumn("copy", F.explode(copies))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(WORD), F.lit(0))
    text = F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left), " ")).otherwise(F.col("doc.text"))
    kept = [F.col(f"doc.{c}").alias(c) for c in DOCUMENT_COLUMNS if c not in ("text", "n_chars")]
    return rows.select(*kept, text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words a mix with source weights 5, 2, 1 takes from every document."""
    taken = take_words(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return taken.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
