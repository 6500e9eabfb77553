"""Remove lines that repeat an earlier line, exactly or nearly, keeping one of each group.

Lines are compared without case, punctuation and spacing. Each gets a 126-bit SimHash of
its distinct words: every bit is the majority among the words' hashes. Two hashes that
differ in at most three bits agree on one of four blocks, so lines that share a block are
candidates, and an edit distance decides. Words of a long line are dealt into classes by a
hash, with a SimHash each, and one shared block of one class makes a candidate.

One edited word changes too many bits of a short line's SimHash. So lines also meet if they
are equal but for one word: short ones by their words without each one in turn, others by
their first or last half. Lines too short to be compared so are repeats only if equal.
Characters of scripts without spaces count as words. All of it is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm.corpus import documents
from orgscope.llm.linking import links_in_groups, matching
from orgscope.operators.components import connected_components
from orgscope.session import materialize

SIMILARITY = 0.75
MIN_WORDS, MIN_CHARACTERS = 5, 20
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
CLASS_WORDS = 192
#: Lines up to this size meet by all words but one, and lines from this size on by halves.
FEW_WORDS = 16
#: Counts of set bits stand side by side in 64-bit integers, so that one addition counts for seven bits.
LANE, LANES = 9, sum(1 << i for i in range(0, 63, 9))


def normal_line(line: Column) -> Column:
    """Lower-case letters and digits, with one space for everything between them."""
    # a-z and 0-9 are letters and digits already, but are told much faster by themselves
    return F.trim(F.regexp_replace(F.lower(line), r"[^a-z0-9\p{L}\p{N}]+", " "))


def line_words(normal: Column) -> Column:
    """The words of a normal line; a character of a script without spaces is one by itself."""
    spread = F.split(F.trim(F.regexp_replace(normal, f"({UNSPACED})", " $1 ")), " +")
    return F.when(F.octet_length(normal) > F.char_length(normal), spread).otherwise(F.split(normal, " "))


def _counts(word_hash: Column, name: str) -> list[Column]:
    """How many of a group's hashes have each of 63 bits set, for at most 511 of them."""
    return [F.sum(F.shiftrightunsigned(word_hash, i).bitwiseAND(F.lit(LANES))).alias(f"{name}{i}") for i in range(LANE)]


def _majority(name: str, n: Column) -> Column:
    """The bits that more than half of ``n`` hashes have set, from their counts."""
    lift = (F.lit((1 << (LANE - 1)) - 1) - F.floor(n / 2)) * F.lit(LANES)
    top = F.lit(LANES << (LANE - 1))
    bits = [F.shiftrightunsigned((F.col(f"{name}{i}") + lift).bitwiseAND(top), LANE - 1 - i) for i in range(LANE)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def line_hashes(lines: DataFrame) -> DataFrame:
    """The SimHash of each class of words of lines (doc_id, line_no, line, words), as two 63-bit halves.

    Lines without words, or with null for them, have none.
    """
    classes = F.ceil(F.size("words") / CLASS_WORDS).alias("classes")
    # exploding a plain column would filter by its size first, and so make the words of every line twice
    word = F.explode(F.coalesce("words", F.array().cast("array<string>"))).alias("word")
    words = lines.select("doc_id", "line_no", "line", classes, word)
    hashes = [F.xxhash64("word", F.lit(i)).alias(name) for i, name in enumerate(("one", "other"), 1)]
    hashed = words.select("doc_id", "line_no", "line", "classes", F.pmod(F.hash("word"), F.col("classes")).alias("class"), *hashes)
    counts = hashed.groupBy("doc_id", "line_no", "line", "classes", "class").agg(
        F.count("*").alias("n"), *_counts(F.col("one"), "low"), *_counts(F.col("other"), "high")
    )
    halves = (_majority(name, F.col("n")).alias(name) for name in ("low", "high"))
    return counts.select("doc_id", "line_no", "line", "classes", "class", *halves)


def edit_keys(words: Column) -> Column:
    """Keys of which two lines share one if a single word was replaced, added or left out."""
    n, none = F.size(words), F.array().cast("array<bigint>")
    hashes = F.transform(F.array_distinct(words), lambda word: F.xxhash64(word))
    zero = F.lit(0).cast("long")
    # the hash of a set is the XOR of its words' hashes, so one more XOR takes a word out
    without_one = F.aggregate(
        hashes, zero, lambda x, y: x.bitwiseXOR(y), lambda whole: F.transform(F.concat(hashes, F.array(zero)), lambda x: x.bitwiseXOR(whole))
    )
    # an odd number of words is halved both ways, as a line with one word more or less has only one of them
    halves = [F.floor(n / 2).cast("int"), F.ceil(n / 2).cast("int")]
    first = [F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), half)) for half in halves]
    last = [F.xxhash64(F.lit("last"), F.slice(words, n - half + 1, half)) for half in halves]
    return F.concat(
        F.when(n <= FEW_WORDS, F.array_remove(without_one, zero)).otherwise(none),
        F.when(n >= FEW_WORDS, F.array_distinct(F.array(*first, *last))).otherwise(none),
    )


def _replaced_characters(one: Column, other: Column) -> Column:
    """An upper bound of the edit distance of two lists of equally many words; null for other lists."""
    edits = F.zip_with(one, other, lambda x, y: F.when(x == y, 0).otherwise(F.greatest(F.char_length(x), F.char_length(y))))
    return F.when(F.size(one) == F.size(other), F.aggregate(edits, F.lit(0), lambda total, n: total + n))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its document, number and normal form."""
    # made before the lines are dealt out, as each later use of a computed column may compute it again
    return docs.select("doc_id", F.posexplode(F.transform(F.split("text", "\n"), normal_line)).alias("line_no", "normal"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_WORDS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Drop every line that belongs to the group of an earlier one.

    Reads ``doc_id`` and ``text``. Returns one row per input row with ``doc`` (all its columns),
    n_lines, n_removed and kept_text. Earlier means a smaller doc_id, then a smaller line number.
    Lines without a letter or digit always stay. Equal lines are linked. So are lines whose edit
    distance is at most ``1 - similarity`` of the longer one's length, if their SimHashes share a
    block or they differ in one word or in one half, and if both have at least ``min_words`` words
    between spaces or ``min_characters`` characters. A line that is a single word has only equal ones.
    A null text has no lines and stays null. Rows that share a doc_id are one document, and rows
    without a doc_id keep their lines.
    """
    long_enough = (F.size(F.split("normal", " ")) >= min_words) | (F.char_length("normal") >= min_characters)
    words = F.when(long_enough, line_words(F.col("normal"))).alias("words")
    split = _lines(docs).where("normal <> ''").select("doc_id", "line_no", F.xxhash64("normal").alias("line"), words)
    hashes = line_hashes(split.withColumn("words", F.array_distinct("words")))
    hashes = materialize(hashes, "line-hashes")
    keys_of_words = F.when(F.col("words").isNotNull(), edit_keys(F.col("words"))).alias("keys")
    lines = materialize(split.select("doc_id", "line_no", "line", keys_of_words), "line-keys")
    blocks = [part for half in ("low", "high") for part in (F.shiftrightunsigned(half, 31), F.col(half).bitwiseAND(F.lit((1 << 31) - 1)))]
    keys = F.array(*(F.xxhash64("classes", "class", F.lit(i), block) for i, block in enumerate(blocks)))
    members = hashes.select(F.explode(keys).alias("key"), F.col("line").alias("id"))
    members = members.unionByName(lines.select(F.explode("keys").alias("key"), F.col("line").alias("id")))

    def verify(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        places = lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at"))
        places = materialize(places.select("line", "at.doc_id", "at.line_no"), "lines-to-compare")
        texts = _lines(matching(docs.select("doc_id", "text"), places.select("doc_id").distinct(), "doc_id"))
        texts = materialize(texts.join(places, ["doc_id", "line_no"]).select("line", "normal").dropDuplicates(["line"]), "compared-lines")
        both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
        longest = F.greatest(F.char_length("one"), F.char_length("other"))

        def within(share: float) -> Column:
            return F.call_function("levenshtein", F.col("one"), F.col("other"), F.floor(longest * share).cast("int")) >= 0

        lengths = F.abs(F.char_length("one") - F.char_length("other")) <= longest * (1 - similarity)
        # replaced words bound the distance at once; else most pairs differ little, which a narrow band of the distance table shows
        replaced = _replaced_characters(F.split("one", " "), F.split("other", " ")) <= F.floor(longest * (1 - similarity))
        near = F.when(replaced, True).when(within((1 - similarity) / 16), True).when(within((1 - similarity) / 4), True)
        return both.where(lengths).where(near.otherwise(within(1 - similarity))).select("a", "b")

    groups = connected_components(links_in_groups(members, verify)).withColumnRenamed("id", "line")
    grouped = lines.select("doc_id", "line_no", "line").join(groups, "line", "left")
    grouped = materialize(grouped.select("doc_id", "line_no", F.coalesce("component", "line").alias("component")), "line-groups")
    first = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = grouped.join(first, "component").where(F.struct("doc_id", "line_no") > F.col("first"))
    dropped = repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id").join(dropped, "doc_id", "left")
    all_lines = F.split("doc.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped"))
    # the outer function holds the split text, which the inner one would split again for every line
    kept = F.transform(F.array(all_lines), lambda lines: F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))[0]
    removed = F.coalesce(F.size("dropped"), F.lit(0))
    return rows.select(
        "doc",
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(all_lines)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(removed).cast("long").alias("n_removed"),
        F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(kept).alias("kept_text"),
    )


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier one, with a digest of the lines kept."""
    kept = remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
