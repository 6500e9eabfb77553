"""Align the tokens of two public tokenizers on the same texts.

The tokenizers library tells which characters a token covers, and sentencepiece which bytes of
the text. These spans cut a text coarsely: a character or byte-fallback sequence that several
tokens spell has only one span for all of them, so the bytes that each token decodes to refine the
cuts. Wherever tokens of both end at the same byte, a group of tokens ends, and within a group all
tokens of one are linked with all tokens of the other.

No token of either vocabulary reaches from a word into the space after it. Texts are therefore cut
there, and each word is aligned once and remembered for a while. The words of a text that are not
known yet are aligned together, as one text.

How many documents hold a link is counted over the whole corpus. Documents are handled in batches,
and a batch sends and gets back one row for each different link, however many documents have it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orgscope.llm.bpe import byte_letters
from orgscope.llm.corpus import documents
from orgscope.llm.packing import pack_plain, unpack_plain
from orgscope.session import materialize

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
REMEMBERED_WORDS, REMEMBERED_LETTERS = 1 << 19, 64
BATCH_LETTERS = 8_000_000
PART_LETTERS, TOGETHER_LETTERS = 1_000_000, 200_000
#: Between a letter, digit or sign and a space that is not the text's last letter.
_WORD_END = re.compile(r"(?<=[\w!-~])(?= .)", re.DOTALL)
#: A word that another one can follow.
_WHOLE_WORD = re.compile(r" .*[\w!-~]", re.DOTALL)


class Alignment(NamedTuple):
    """A word's token ids of both tokenizers in groups, and every link as one number, the first id in its upper half."""

    first: int
    second: int
    groups: int
    text: str
    links: bytes


def token_ends(spans: list[tuple[int, int]], sizes: list[int]) -> list[int]:
    """The byte where each token ends, from the bytes of its span and the number that it decodes to.

    A span's end is exact unless the token spells only part of a character. It then has an empty
    span, or its span reaches into the next one, and it ends as many bytes after the last as it has.
    """
    start, end = np.array(spans, np.int64).reshape(-1, 2).T
    exact = (start < end) & (end <= np.r_[start[1:], np.iinfo(np.int64).max])
    spelled = np.cumsum(sizes)
    last_exact = np.maximum.accumulate(np.where(exact, np.arange(1, len(spans) + 1), 0))
    return (spelled + np.r_[0, end - spelled][last_exact]).tolist()


def character_starts(text: str) -> np.ndarray:
    """The byte where each character of a text starts, and where the last one ends."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.r_[0, np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))]


class Aligner:
    """Aligns words, remembering those it has met lately."""

    def __init__(self, folder: str):
        self.byte_level = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {i: token.content.encode() for i, token in self.byte_level.get_added_tokens_decoder().items()}
        self.first_bytes = {i: special.get(i) or bytes(letters[x] for x in token) for token, i in self.byte_level.get_vocab().items()}
        self.second_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        # each id as text, with the mark that follows it within its group and at the end
        self.first_texts = np.array([(f"{i},", f"{i}|") for i in range(max(self.first_bytes) + 1)], object)
        self.second_texts = np.array([(f"{i},", f"{i};") for i in range(len(self.second_bytes))], object)
        self.known: dict[str, Alignment | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def words(self, words: list[str]) -> list[Alignment | None]:
        """The alignments of a text's consecutive words, each with its space; null where either tokenizer's bytes differ from the word."""
        known = self.known
        new = [*dict.fromkeys([w for w in words if w not in known])]
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known = self.known = {w: known[w] for w in dict.fromkeys(words) if w in known}
            known.update(zip(new, self._align(new)))
        found = [known[w] for w in words]
        for word in new:
            if len(word) > REMEMBERED_LETTERS:
                del known[word]
        return found

    def learn(self, words: Iterator[str]) -> None:
        """Align words of several texts together, if they are short enough to be remembered."""
        known = self.known
        self.words([w for w in dict.fromkeys(words) if w not in known and len(w) <= REMEMBERED_LETTERS and _WHOLE_WORD.fullmatch(w)])

    def _align(self, words: list[str]) -> list[Alignment | None]:
        """Align words as one text, in halves if it is not spelled exactly, until the words at fault stand alone."""
        text = "".join(words)
        coded = self.byte_level.encode(text, add_special_tokens=False)
        # the space before the text belongs to the first piece
        pieces = self.pieces.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        first_bytes, second_bytes = [self.first_bytes[i] for i in coded.ids], [self.second_bytes[i] for i in pieces["ids"]]
        if not b"".join(first_bytes) == b"".join(second_bytes) == text.encode():
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [None]
        at = character_starts(text)
        pairs = lambda spans: np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)
        first_ends = token_ends(at[pairs(coded.offsets)], list(map(len, first_bytes)))
        second_spans = pairs(pieces["offsets"]) + 1
        second_spans[0, 0] = 0
        second_ends = token_ends(second_spans, list(map(len, second_bytes)))
        word_ends = at[np.cumsum(list(map(len, words)))]
        return self._group(np.array(coded.ids), np.array(pieces["ids"]), first_ends, second_ends, word_ends)

    def _group(self, first: np.ndarray, second: np.ndarray, first_ends: list[int], second_ends: list[int], word_ends: np.ndarray) -> list[Alignment]:
        """Group the tokens of a text wherever tokens of both end, and deal the groups out to its words."""
        cuts, a, b = np.intersect1d(first_ends, second_ends, assume_unique=True, return_indices=True)
        a, b = np.r_[0, a + 1], np.r_[0, b + 1]  # where the groups' tokens start
        in_a, in_b = np.diff(a), np.diff(b)
        group_a, group_b = np.repeat(np.arange(len(cuts)), in_a), np.repeat(np.arange(len(cuts)), in_b)
        last_a, last_b = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
        last_a[a[1:] - 1] = last_b[b[1:] - 1] = 1
        texts = np.empty(len(first) + len(second), object)
        texts[np.arange(len(first)) + b[group_a]] = self.first_texts[first, last_a]
        texts[np.arange(len(second)) + a[group_b + 1]] = self.second_texts[second, last_b]
        text, letters = "".join(texts), np.r_[0, np.cumsum(list(map(len, texts)))]
        partners = in_b[group_a]
        nth = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        links = (np.repeat(first, partners) << 32 | second[np.repeat(b[group_a], partners) + nth]).tobytes()
        ends = np.r_[0, np.searchsorted(cuts, word_ends, "right")]  # the groups where words end
        link_ends = 8 * np.r_[0, np.cumsum(in_a * in_b)][ends]
        counts = [np.diff(x).tolist() for x in (a[ends], b[ends], ends)]
        spans = [x.tolist() for x in (letters[(a + b)[ends]], link_ends)]
        return [
            Alignment(*sizes, text[start : end - 1], links[low:high])
            for *sizes, start, end, low, high in zip(*counts, spans[0], spans[0][1:], spans[1], spans[1][1:])
        ]


@lru_cache(maxsize=1)
def shared_aligner(folder: str) -> Aligner:
    """The aligner of this process, so that the words of one task are still known in the next."""
    return Aligner(folder)


@dataclass
class Aligned:
    """A document's tokens, groups and links: how often each different one occurs, and a digest of the groups."""

    first: int = 0
    second: int = 0
    groups: int = 0
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    digest: str = ""


def text_parts(text: str) -> Iterator[list[str]]:
    """The words of a text, each with the space before it, in lists of bounded size."""
    text, start = " " + text, 0
    while start < len(text):
        cut = _WORD_END.search(text, start + PART_LETTERS)
        end = cut.start() if cut else len(text)
        yield _WORD_END.split(text[start:end])
        start = end


def align_text(aligner: Aligner, text: str | None) -> Aligned:
    """Align a whole text. One that is null or empty, or that either tokenizer does not spell exactly, has no tokens."""
    return align_parts(aligner, text_parts(text) if text else ())


def align_texts(aligner: Aligner, texts: Iterator[str | None]) -> Iterator[Aligned]:
    """Align every text, as ``align_text`` does; the new words of several short ones are aligned together."""

    def close() -> Iterator[Aligned]:
        aligner.learn(chain.from_iterable(chain.from_iterable(waiting)))
        return map(partial(align_parts, aligner), waiting)

    waiting, letters = [], 0
    for text in texts:
        size = len(text or "")
        if letters + size > TOGETHER_LETTERS:
            yield from close()
            waiting, letters = [], 0
        if size > TOGETHER_LETTERS:
            yield align_text(aligner, text)
        else:
            waiting.append([*text_parts(text)] if text else [])
            letters += size
    yield from close()


def align_parts(aligner: Aligner, parts: Iterable[list[str]]) -> Aligned:
    """Align a text that is given as lists of its words."""
    out, digest = Aligned(), sha256()
    for words in parts:
        found = aligner.words(words)
        if None in found:
            return Aligned()
        first, second, groups, texts, links = zip(*found)
        digest.update((";" * (out.groups > 0) + ";".join(texts)).encode())
        links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        if out.groups:
            links, at = np.unique(np.r_[out.links, links], return_inverse=True)
            times = np.bincount(at, np.r_[out.times, times]).astype(np.int64)
        out.first, out.second, out.groups = out.first + sum(first), out.second + sum(second), out.groups + sum(groups)
        out.links, out.times = links, times
    out.digest = digest.hexdigest() if out.groups else ""
    return out


BATCHES = """batch long, ids array<long>, first array<long>, second array<long>, groups array<long>, digests array<string>,
    sizes array<long>, places binary, times binary, links array<long>, documents array<long>"""


def _align_batches(folder: str, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of documents, with its different links and how many documents have each."""
    aligner, task, number = shared_aligner(folder), TaskContext.get().partitionId(), 0

    def close(ids: list, found: list[Aligned]) -> pa.RecordBatch:
        links, places = np.unique(np.concatenate([a.links for a in found]), return_inverse=True)
        columns = {
            "batch": (task << 32) + number,
            "ids": ids,
            "first": [a.first for a in found],
            "second": [a.second for a in found],
            "groups": [a.groups for a in found],
            "digests": [a.digest for a in found],
            "sizes": [len(a.links) for a in found],
            "places": pack_plain(places.astype(np.int32)),
            "times": pack_plain(np.concatenate([a.times for a in found])),
            "links": links,
            "documents": np.bincount(places, minlength=len(links)),
        }
        return pa.RecordBatch.from_pylist([columns], _arrow_schema())

    ids, found, letters = [], [], 0
    for part in parts:
        aligned = align_texts(aligner, (text.as_py() for text in part.column(1)))
        for doc, size, one in zip(part.column(0).to_pylist(), pc.utf8_length(part.column(1)).to_pylist(), aligned):
            ids.append(doc)
            found.append(one)
            letters += size or 0
            if letters >= BATCH_LETTERS:
                yield close(ids, found)
                ids, found, letters, number = [], [], 0, number + 1
    if ids:
        yield close(ids, found)


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    types = {"batch": pa.int64(), "digests": pa.list_(pa.string()), "places": pa.binary(), "times": pa.binary()}
    return pa.schema([(name, types.get(name, longs)) for name in (c.split()[0] for c in BATCHES.split(","))])


def _score_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document, from its batch and what the corpus says of the batch's links."""
    for part in parts:
        for i in range(len(part)):
            row = {name: part.column(name)[i] for name in part.schema.names}
            get = lambda name: row[name].values.to_numpy(zero_copy_only=False) if row[name].values is not None else np.zeros(0, np.int64)
            places, times = unpack_plain(row["places"].as_py(), np.int32), unpack_plain(row["times"].as_py(), np.int64)
            owner = np.repeat(np.arange(len(row["ids"])), get("sizes"))
            add_up = lambda values: pa.array(np.bincount(owner, values, len(row["ids"])).astype(np.int64))
            columns = [row["ids"].values, row["first"].values, row["second"].values, row["groups"].values, add_up(times)]
            columns += [add_up(times * get("best")[places]), add_up(times * get("count")[places]), row["digests"].values]
            yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Align both tokenizers on every ``text``, and tell how common its links are in the corpus.

    Returns doc_id; n_a and n_b, the tokens of each; n_groups; n_links, all pairs within groups; n_best,
    the links that no other one of the same first token is more common than; count_sum, in how many documents
    each link is found, added up over the links; and groups_sha256, a digest of all groups' ids. Texts that are
    null, empty or not spelled exactly by both tokenizers have zeros and ''. Rows that share a doc_id count
    as several documents, and a null doc_id stays null.
    """
    batches = materialize(docs.select("doc_id", "text").mapInArrow(lambda parts: _align_batches(tokenizer_dir, parts), BATCHES), "aligned-batches")
    sent = batches.select("batch", F.posexplode(F.arrays_zip("links", "documents")).alias("place", "sent"))
    sent = sent.select("batch", "place", F.col("sent.links").alias("link"), F.col("sent.documents").alias("documents"))
    counts = sent.groupBy("link").agg(F.sum("documents").alias("count"))
    # a token has at most as many links as the other vocabulary has tokens
    most = F.max("count").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = counts.withColumn("best", (F.col("count") == most).cast("long"))
    back = sent.select("batch", "place", "link").join(counts, "link").groupBy("batch")
    back = back.agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("back"))
    scored = batches.drop("links", "documents").join(back, "batch", "left").select("*", "back.count", "back.best").drop("back")
    return scored.mapInArrow(
        _score_batches, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def align_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the two tokenizers' tokens line up in every document, and how common the links are."""
    return align_documents(documents(spark, tables_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
