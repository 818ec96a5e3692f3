"""Reply trees and their formatted conversations, read back. All messages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.chat import best_branches, conversation_report, escape, format_conversations, read_learned, read_turns, unescape

MESSAGES = "id long, parent long, role string, text string, score double"


def _branches(messages):
    """The best branch of each tree, following parents one by one."""
    by_id = {m[0]: m for m in messages}
    replied = {m[1] for m in messages}
    best = {}
    for m in messages:
        if m[0] not in replied:
            path = [m]
            while path[-1][1] in by_id:
                path.append(by_id[path[-1][1]])
            rank = (-sum(p[4] or 0 for p in path) / len(path), m[0])
            best[path[-1][0]] = min(best.get(path[-1][0], (rank, path)), (rank, path))
    return {path[0][0]: [p[0] for p in reversed(path)] for _, path in best.values()}


@pytest.mark.parametrize("deep", [False, True])
def test_best_branch_of_each_tree(spark, deep):
    rng = random.Random(6)
    rows = [(i, i - 1 if deep and i else rng.choice([None, 999, *range(i)]) if i else None, "user", str(i), rng.choice([None, 0.5, float(i % 7)])) for i in range(70)]
    got = {}
    for r in best_branches(spark.createDataFrame(rows, MESSAGES)).collect():
        got.setdefault(r.leaf, []).append((r.up, int(r.text)))
    assert {leaf: [i for _, i in sorted(path, reverse=True)] for leaf, path in got.items()} == _branches(rows)


def test_circles_repeats_and_nulls(spark):
    rows = [(1, 2, "user", "a", 1.0), (2, 1, "user", "b", 1.0), (3, None, "user", "c", 1.0), (3, None, "user", "c", 1.0), (None, 3, "user", "d", 1.0)]
    assert [(r.leaf, r.text) for r in best_branches(spark.createDataFrame(rows, MESSAGES)).collect()] == [(3, "c")]
    assert best_branches(spark.createDataFrame([], MESSAGES)).count() == 0


def test_any_text_survives_formatting(spark):
    rng = random.Random(7)
    pieces = ["<", "|", "<|im_end|>\n", "<|im_start|>", "\\", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\n", "é", "\U0001f600", "﻿", "$1", "%0A", "%"]

    def text():
        return rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))])

    rows = [(i // 5, 5 - i % 5, rng.choice(["assistant", "user", None, "a\nb%", "<|im_end|>"]), text()) for i in range(1500)]
    frame = spark.createDataFrame(rows, "leaf long, up long, role string, text string")
    done = format_conversations(frame)
    got = done.select("leaf", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert len(got) == 300
    for r in got:
        turns = [(role or "", said or "") for leaf, _, role, said in rows if leaf == r.leaf]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(said for role, said in turns if role == "assistant")
        assert r.formatted.count("<|im_end|>") == len(turns)
    plain = frame.select("text", escape(F.col("text")).alias("e")).withColumn("back", unescape(F.col("e")))
    assert plain.where("not (back <=> text)").count() == 0


def test_turns_with_equal_numbers_and_no_turns(spark):
    kinds = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "system", "s"), (2, 3, "assistant", None)]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_report(spark.createDataFrame(rows, kinds)).collect()}
    assert got == {1: (3, 0), 2: (1, 0)}
    assert conversation_report(spark.createDataFrame([], kinds)).count() == 0
