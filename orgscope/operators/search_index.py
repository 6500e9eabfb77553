"""An inverted index of the catalog's words, laid out so that looking up a word reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLACES = {"name": "in_name", "description": "in_description", "topics": "in_topics"}
BUCKETS = 256
INDEX_COLUMNS = ["word", "full_name", *PLACES.values(), "rarity"]


def search_words(text: Column) -> Column:
    """The lower-cased words of a text: its runs of letters and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)


def _tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions.

    Given as a number, they are not merged by their compressed size, of which entries take many times as much memory.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def search_index(repos: DataFrame) -> DataFrame:
    """One row per word and repository, where the word stands, and how rare it is.

    A repository is a ``full_name`` with the texts of all its rows. ``rarity`` is the natural logarithm of
    the number of repositories by the number of those that have the word.
    """
    def found_in(place: str) -> Column:
        text = F.concat_ws("\n", place) if place == "topics" else F.col(place)
        return F.transform(F.coalesce(search_words(text), F.array()), lambda word: F.struct(word.alias("word"), F.lit(place).alias("place")))

    # repositories are brought together by their texts, which are shorter than their words with a name on each
    texts = repos.where("full_name IS NOT NULL").select("full_name", *PLACES).repartition(_tasks(repos), "full_name")
    found = F.flatten(F.array(*map(found_in, PLACES)))
    words = texts.select("full_name", F.explode(F.array_distinct(found)).alias("found"))
    flags = [F.max(F.col("found.place") == place).alias(flag) for place, flag in PLACES.items()]
    entries = words.groupBy("full_name", F.col("found.word").alias("word")).agg(*flags)
    having = entries.groupBy("word").agg(F.count("*").alias("having"))
    total = repos.agg(F.count_distinct("full_name").alias("total"))
    rare = having.join(F.broadcast(total)).select("word", F.log(F.col("total") / F.col("having")).alias("rarity"))
    # hashing the words, one row each, spares sorting all entries
    return entries.join(rare.hint("shuffle_hash"), "word").select(*INDEX_COLUMNS)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_search_index(index: DataFrame, path: str) -> None:
    """Write the index in one folder per bucket of words, sorted by word.

    Tasks get equal ranges of the sorted index, so a word that very many repositories have is
    written by several of them, and any other word lies in one or two files.
    """
    order = ["bucket", "word", "full_name"]
    dealt = index.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange(_tasks(index), *order).sortWithinPartitions(*order)
    dealt.write.partitionBy("bucket").parquet(path)


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def find_repositories(spark: SparkSession, path: str, terms: str) -> DataFrame:
    """Repositories that have any of the terms' words, best first: by the added rarity of the words they have.

    Reads only the folders of the words asked for, and in them only the parts whose range of words fits.
    """
    asked = spark.range(1).select(F.explode(F.array_distinct(search_words(F.lit(terms)))).alias("word")).select("word", _bucket(F.col("word")))
    words = {row[0]: row[1] for row in asked.collect()}
    entries = spark.read.parquet(path).where(F.col("bucket").isin(*words.values()) & F.col("word").isin(*words))
    score = F.sum("rarity").alias("score")
    return entries.groupBy("full_name").agg(F.count("*").alias("words"), score).orderBy(F.desc("score"), "full_name")
