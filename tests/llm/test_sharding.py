"""Shards against every possible way to cut small tables."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.sharding import group_ends, shard_documents, smallest_capacity


@pytest.mark.parametrize("seed", range(4))
def test_capacity_is_the_smallest_possible(spark, seed):
    rng = random.Random(seed)
    texts = [("x" * rng.choice([0, 3, 40, rng.randrange(300)])) + str(rng.randrange(9)) for _ in range(14)]
    ends = group_ends(spark.createDataFrame([(t,) for t in texts], "text string"), "text").orderBy("group").collect()
    sizes = [r["size"] for r in ends]
    assert [r.stop for r in ends] == [sum(sizes[: i + 1]) for i in range(len(sizes))]
    cuts = ([0, *c, len(sizes)] for c in combinations(range(1, len(sizes)), 3))
    best = min(max(sum(sizes[a:b]) for a, b in zip(c, c[1:], strict=False)) for c in cuts)
    frame = spark.createDataFrame([(r["size"], r.stop) for r in ends], "size long, stop long")
    assert smallest_capacity(frame, 4, sum(sizes), max(sizes)) == best


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    rng = random.Random(9)
    rows = [(i, f"text {rng.randrange(400)} " * rng.randrange(1, 9)) for i in range(1500)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    shards, slots, size = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in got:
        shards[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
        size[r.shard] += len(r.text) + 1
    assert len(got) == 1500 and all(len(s) == 1 for s in shards.values())
    assert sorted(slots) == list(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.1 * min(size.values())


def test_odd_rows_and_columns(odd_documents, no_documents):
    got = shard_documents(odd_documents, shards=3)
    assert got.columns == [*odd_documents.columns, "shard_1", "slot_1"]
    assert got.count() == odd_documents.count() and got.where("shard <> 'kept' or slot <> 7").count() == 0
    slots = got.groupBy("shard_1").agg(F.max("slot_1").alias("last"), F.count_distinct("slot_1").alias("n"))
    assert slots.where("last + 1 <> n").count() == 0
    assert shard_documents(no_documents).count() == 0
