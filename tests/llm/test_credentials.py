"""Credential parts against Python's own matches. All credentials here are made up."""

import random
import re

from ledgerlens.llm.credentials import PARTS, SCOPE, credential_spans

BARE = "aB3" + "xY7z" * 9 + "Q"


def _base(text):
    found = []
    for kind, part in enumerate(PARTS[:3]):
        pattern = part.pattern if kind != 2 else "[0-9a-f]+"
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[part.group]) >= part.least]
    return sorted(found)


def _spans(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in credential_spans(frame).collect()}


def test_base_parts_equal_plain_matches(spark):
    rng = random.Random(4)
    pieces = ["password", "TOKEN", "api_key", "=", ":", " ", '"', "'", "AKIA", "ABCD1234EFGH", "0123456789abcdef" * 2, "é", "\U0001f600", "abc", "token=", "\n", "ſecret=abcdefghij"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += [None, "", "secret=token:abcdefghij", "password = hunter2 password = hunter2hunter2", "token=abcdefgh " * 3000]
    got = _spans(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i][0] == _base(text), text


def test_weak_parts_need_a_partner_close_by(spark):
    key = "AKIA" + "Q7" * 8
    far = "." * (SCOPE + 1)
    texts = [BARE, f"{key} {BARE}", f"{key} {far} {BARE}", f"username: mia {far} x", f"username: mia\n{BARE}\nhttps://db.example.org/x", "https://example.org/page"]
    kinds = [[PARTS[kind].kind for _, kind, _ in spans] for _, spans in (_spans(spark, texts)[i] for i in range(len(texts)))]
    assert kinds == [[], ["access", "bare"], ["access"], [], ["user", "bare", "endpoint"], []]


def test_odd_rows(odd_documents, no_documents):
    assert credential_spans(odd_documents).where("size(spans) = 0").count() == odd_documents.count()
    assert credential_spans(no_documents).count() == 0


def test_a_text_with_very_many_parts(spark):
    """Made-up passwords, a hundred thousand in one text: each is found at its place."""
    line, n = "password: abcdefgh12\n", 100_000
    frame = spark.createDataFrame([(1, line * n)], "doc_id long, text string")
    spans = credential_spans(frame).first().base
    assert [(s.start, s.stop) for s in spans] == [(i * len(line), (i + 1) * len(line) - 1) for i in range(n)]
