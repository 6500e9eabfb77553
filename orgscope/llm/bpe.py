"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A word starts as a doubly linked list of symbols. A priority queue holds the rank of every
neighbouring pair that the vocabulary can merge; the lowest rank is merged first, its new
neighbours join the queue, and entries whose symbols have changed since are skipped.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.llm.corpus import documents

CACHED_WORDS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says: tokens, merge ranks, the mark of a word's end, and special tokens."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    word_end: str
    special: dict[str, int]
    word_pattern: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizers file whose words are lower-cased, spelled in bytes and closed by an end mark."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
    return Vocabulary(
        ids=model["vocab"],
        ranks={pair: rank for rank, pair in enumerate(pairs)},
        word_end=model["end_of_word_suffix"] or "",
        special={t["content"]: t["id"] for t in spec["added_tokens"]},
        word_pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
    )


def byte_letters() -> list[str]:
    """A printable letter for each byte: itself where it is printable, else the next unused one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merge_word(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge neighbouring symbols, lowest rank first and leftmost among equals, until none can be."""
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    queue = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, a, b = heapq.heappop(queue)
        right = after[left]
        if symbols[left] != a or right < 0 or symbols[right] != b:
            continue
        symbols[left], symbols[right] = a + b, ""
        after[left] = after[right]
        if after[right] >= 0:
            before[after[right]] = left
        for i, j in ((before[left], left), (left, after[left])):
            if i >= 0 and j >= 0 and (rank := ranks.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(queue, (rank, i, symbols[i], symbols[j]))
    return [s for s in symbols if s]


class Encoder:
    """Encodes texts to token ids, remembering the words it has met lately."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.letters = byte_letters()
        self.words = regex.compile(vocabulary.word_pattern)
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.tokens = {i: t for t, i in {**vocabulary.ids, **vocabulary.special}.items()}
        self.known: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """A word's ids as little-endian 32-bit integers."""
        found = self.known.get(word)
        if found is None:
            symbols = [self.letters[b] for b in word.encode()]
            symbols[-1] += self.vocabulary.word_end
            ids = [self.vocabulary.ids[s] for s in merge_word(symbols, self.vocabulary.ranks) if s in self.vocabulary.ids]
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """A text's ids, one after the other as little-endian 32-bit integers."""
        parts, end = [], 0
        for mark in self.special.finditer(text):
            parts += [self._plain(text[end : mark.start()]), pack("<I", self.vocabulary.special[mark.group()])]
            end = mark.end()
        return b"".join([*parts, self._plain(text[end:])])

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # letter by letter where a capital sigma stands, which Python lowers by its place in the word
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return b"".join(map(self.word, self.words.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, one after the other with spaces between."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in memoryview(ids).cast("I")])


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document's ``text`` (null: empty) and decode the result.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in parts:
            for start in range(0, len(part), 500):
                some = part.slice(start, 500)
                ids = [encoder.encode(t or "") for t in some.column(1).to_pylist()]
                columns = [some.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.record_batch([*columns, pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long, ids binary, decoded string")


def tokenize_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(documents(spark, tables_dir), read_vocabulary(path))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
