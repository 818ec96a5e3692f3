"""Token alignment against a plain walk over the tokens of the public libraries."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm.token_alignment import FIRST_VOCABULARY, SECOND_VOCABULARY, align_tokens, linked_texts, pair_counts

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabularies():
    with open(f"{FOLDER}/{FIRST_VOCABULARY}", encoding="utf-8") as a, open(f"{FOLDER}/{SECOND_VOCABULARY}", "rb") as b:
        return a.read(), b.read()


def _groups(text, a_tokens, b_tokens):
    """Groups of (ids, ids) between common ends; none where the pieces don't spell the text."""
    byte = {}
    for b in range(256):
        byte[chr(b) if chr(b).isprintable() and b not in (32, 173) else chr(256 + len([c for c in byte if ord(c) > 255]))] = b
    if not text:
        return []
    a = a_tokens.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
    b = []
    for i in b_tokens.encode(text):
        piece = b_tokens.id_to_piece(i)
        b.append((i, bytes.fromhex(piece[3:5]) if b_tokens.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(s for _, s in a) != (" " + text).encode() or b"".join(s for _, s in b) != (" " + text).encode():
        return []
    out, left, right, at, to = [], [], [], 0, 0
    a, b = iter(a), iter(b)
    whole = len((" " + text).encode())
    while at < whole or to < whole:
        if at <= to:
            i, s = next(a)
            left.append(i)
            at += len(s)
        else:
            i, s = next(b)
            right.append(i)
            to += len(s)
        if at == to:
            out.append((left, right))
            left, right = [], []
    return out


def _expected(texts):
    a_tokens = Tokenizer.from_file(f"{FOLDER}/{FIRST_VOCABULARY}")
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{SECOND_VOCABULARY}")
    groups = [_groups(t, a_tokens, b_tokens) for t in texts]
    links = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    rows = []
    for g in groups:
        counts = [(links[a[-1], b[-1]], b[-1]) for a, b in g]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(n == most[b] for n, b in counts),
                     sum(n for n, _ in counts), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    texts_of = Counter(pair for g in groups for pair in {(a[-1], b[-1]) for a, b in g})
    return rows, {pair: (texts_of[pair], n) for pair, n in links.items()}


def test_alignment_equals_a_plain_walk(spark, vocabularies):
    rng = random.Random(2)
    parts = ["the", " ", "  ", "\n", "\t", "über", "日本", "𝒳", "▁", "<s>", "</s>", "<0x41>", "<|endoftext|>", "don't", "1234", "é", "\x00", "...", "ﬁ", "a" * 50]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [t.replace("▁", "") for t in texts] + [None, "", " ", "the " * 3000, "the", "a" + " " * 200_000 + "b", "\n" * 1500]
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    rows, pairs = _expected(texts)
    assert [tuple(r)[1:] for r in sorted(align_tokens(documents, *vocabularies).collect())] == rows
    counted = pair_counts(linked_texts(documents, *vocabularies)).collect()
    assert {(r.a, r.b): (r.n_texts, r.n_links) for r in counted} == pairs


def test_odd_rows(spark, vocabularies, odd_documents, no_documents):
    rows = align_tokens(odd_documents, *vocabularies).collect()
    texts = [r.text for r in odd_documents.collect()]
    assert Counter(tuple(r)[1:] for r in rows) == Counter(_expected(texts)[0])
    assert align_tokens(no_documents, *vocabularies).count() == 0
