"""Repetition measures against counts made word by word."""

import random
import re
from collections import Counter

import pyarrow as pa

from ledgerlens.llm.repetition import drop_repetitive, measure, repetition


def _expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
        "base_failed": len(words) < 10 or 100 * len(inside) > 20 * len(words),
    }


def test_measures_equal_plain_counts():
    rng = random.Random(5)
    pieces = ["a", "b", "ab", "é", "#", "\x85", "\x1c", "x|y", " ", " ", "  ", "\n", "\n", "\t", "\r"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(90))) for _ in range(600)] + [None, "", "\n\n", "a b c d e " * 400]
    got = measure(pa.array(texts)).to_pylist()
    for text, row in zip(texts, got, strict=True):
        assert {k: row[k] for k in _expected(text)} == _expected(text), text
        assert not (row["base_failed"] and row["kept"])


def test_verdicts():
    plain = " ".join(f"w{i}" for i in range(200))
    line = " ".join(f"n{i}" for i in range(9))
    texts = {
        plain: True, "too short": False, "again and again " * 20: False, plain + f"\n{line}\n{line}": True,
        "\n".join([plain[:300]] + [line] * 12): False, plain.replace(" ", "*** "): False,
    }
    assert [row["kept"] for row in measure(pa.array(list(texts))).to_pylist()] == list(texts.values())


def test_odd_rows_and_columns(spark, odd_documents, no_documents):
    kept = drop_repetitive(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0, r.measures) for r in kept.collect()) == [(i, "kept") for i in (0, 1, 1, 2, 7, 9)]
    assert drop_repetitive(no_documents).count() == 0
    assert no_documents.select(repetition("text")).count() == 0
