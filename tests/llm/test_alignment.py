"""Token alignment against a plain one that encodes whole texts and adds up token sizes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from types import SimpleNamespace

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orgscope.llm import alignment
from orgscope.llm.bpe import byte_letters


def ends(tokens):
    out, at = [], 0
    for token in tokens:
        at += len(token)
        out.append(at)
    return out


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    groups = []
    for text in texts:
        first, second = one.encode(" " + (text or ""), add_special_tokens=False), other.encode(text or "")
        a = [bytes(letters[x] for x in t) for t in first.tokens]
        b = [bytes([int(p[1:-1], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(second, other.id_to_piece(second))]
        groups.append([])
        if not text or not b"".join(a) == b"".join(b) == (" " + text).encode():
            continue
        cuts = sorted({*ends(a)} & {*ends(b)})
        for start, end in zip([0, *cuts], cuts):
            groups[-1].append(tuple([i for i, e in zip(ids, ends(t)) if start < e <= end] for ids, t in ((first.ids, a), (second, b))))
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    counts = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {
        i: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own),
            sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest() if g else "")
        for i, (g, own) in enumerate(zip(groups, links))
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghiäöüßé日本語𒀀🙂'’-_.,!?0123́‍", k=rng.randint(1, 9)))
    space = lambda: rng.choice([" "] * 8 + ["  ", "    ", "\n", "\n\n", " \n ", "\t", " ", "　", "\x1c", "\r\n", "  "])
    made_up = ["".join(word() + space() for _ in range(rng.randint(1, 60))) for _ in range(150)]
    odd = [None, "", " ", "  ", "a", " a", "a ", "a  ", "<|endoftext|> x <s></s> <unk> <0x41>", "▁ a▁b", "a ▁", "\x00", "x" * 5000, "日本" * 900, "Word word. " * 700]
    return made_up + odd + made_up[:20]


def test_equals_the_plain_alignment(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_documents(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert got == plain_alignment(texts)


def test_parts_of_long_texts(texts, monkeypatch):
    aligner = alignment.Aligner(os.environ["TOKENIZER_DIR"])
    whole = [alignment.align_text(aligner, t) for t in texts]
    monkeypatch.setattr(alignment, "PART_LETTERS", 10)
    parts = [alignment.align_text(aligner, t) for t in texts]
    assert [(a.digest, a.links.tolist(), a.times.tolist()) for a in whole] == [(a.digest, a.links.tolist(), a.times.tolist()) for a in parts]


def test_new_words_of_several_texts_are_encoded_together(texts):
    aligner = alignment.Aligner(os.environ["TOKENIZER_DIR"])
    one_by_one = [alignment.align_text(aligner, t) for t in texts]
    aligner, calls = alignment.Aligner(os.environ["TOKENIZER_DIR"]), []
    pieces = aligner.pieces
    aligner.pieces = SimpleNamespace(encode=lambda text, **options: calls.append(text) or pieces.encode(text, **options))
    common = [f"{word} {i}." for i in range(500) for word in ("Made", "up")]
    assert len(list(alignment.align_texts(aligner, iter(common)))) == 1000 and len(calls) == 1
    together = list(alignment.align_texts(aligner, iter(texts)))
    assert [(a.digest, a.links.tolist(), a.times.tolist()) for a in one_by_one] == [(a.digest, a.links.tolist(), a.times.tolist()) for a in together]


def test_tokens_within_a_character():
    assert alignment.token_ends([(0, 2), (2, 5), (2, 5), (5, 6)], [2, 1, 2, 1]) == [2, 3, 5, 6]
    assert alignment.token_ends([(0, 1), (1, 1), (1, 1), (1, 4)], [1, 1, 1, 1]) == [1, 2, 3, 4]


def test_an_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0
