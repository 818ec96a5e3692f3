"""Repeated passages against a count of every string of that length."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import repeated_passages
from ledgerlens.llm.repeated_passages import cut_pieces, long_prefixes, remove_repeated_passages


def _expected(texts, length):
    """(bytes, removed bytes, removed stretches, digest of the rest) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g)).hexdigest()))
    return out


def _texts(rng):
    """Made-up texts that share passages, with edits, repeats within a text, and runs of one letter."""
    words = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 40))) for _ in range(12)]
    texts = [None, "", "short", "a" * 90, "ab" * 60, passages[0] * 3]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=9)) for _ in range(rng.randrange(6))]
        text = " ".join(parts)
        if text and rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return [*texts, texts[-1], texts[-1]]


@pytest.mark.parametrize("length", [2, 7, 20, 100])
def test_long_prefixes_equal_counts(length):
    rng = random.Random(length)
    for alphabet in ("ab", "abcdefgh"):
        part = "".join(rng.choice(alphabet) for _ in range(150))
        data = (part + "x" + part[20:130] + "a" * 120 + "y" + part[::-1] + part).encode() + b"\xff"
        seen = Counter(data[i : i + length] for i in range(len(data) - length + 1))
        got = long_prefixes(np.frombuffer(data, dtype=np.uint8), length)
        assert [bool(g) for g in got[: len(data) - length + 1]] == [seen[data[i : i + length]] > 1 for i in range(len(data) - length + 1)]


def test_equal_passages_share_an_anchor(monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK", 64)
    rng = random.Random(3)
    texts = [t.encode() for t in _texts(rng) if t]
    starts = np.cumsum([0, *map(len, texts)])
    anchors = {}
    n = 0
    for first, passages, anchor, _ in cut_pieces(np.frombuffer(b"".join(texts), dtype=np.uint8), starts, 50):
        for f, p, a in zip(first, passages, anchor, strict=True):
            text = np.searchsorted(starts, f, side="right") - 1
            for i in range(f, f + p):
                passage = texts[text][i - starts[text] :][:50]
                assert len(passage) == 50 and anchors.setdefault(passage, a) == a
                n += 1
    assert n == sum(max(0, len(t) - 49) for t in texts)


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_documents_equal_counts(spark, monkeypatch, block):
    """With small blocks most anchors are counted string by string."""
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    texts = _texts(random.Random(11))
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    rows = sorted(remove_repeated_passages(documents.repartition(5), 50).collect())
    assert [tuple(r)[1:] for r in rows] == _expected(texts, 50)


def test_odd_rows(spark, odd_documents, no_documents):
    rows = sorted(remove_repeated_passages(odd_documents).collect(), key=lambda r: (r.doc_id or 0, r.n_bytes))
    texts = [r.text for r in sorted(odd_documents.collect(), key=lambda r: (r.doc_id or 0, len((r.text or "").encode())))]
    assert [tuple(r)[1:] for r in rows] == _expected(texts, 200)
    assert remove_repeated_passages(no_documents).count() == 0
