"""Source mixes: targets by repeated sharing, and what the mix takes of each source."""

import random
from collections import defaultdict

import pytest

from ledgerlens.llm.mixing import BUDGET_SHARE, REPEATS, WEIGHTS, mix, mixed_documents, source_targets


def _shared(sizes):
    """Give out the budget by weight, take back what sources can't use, and share it again."""
    weights = {s: WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, BUDGET_SHARE * sum(sizes.values())
    while True:
        waiting = [s for s in sizes if s not in full]
        share = {s: left * weights[s] / sum(weights[w] for w in waiting) for s in waiting}
        over = [s for s in waiting if share[s] > REPEATS * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = REPEATS * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 100, rng.randrange(10_000)]) for s in ["a", "B", "é", "\U0001f600", "￮", "src10", "src9", None]}
    frame = spark.createDataFrame([(s is None, s or "", n) for s, n in sizes.items()], "no_source boolean, source string, source_size long")
    got = {None if r.no_source else r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(_shared(sizes))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice("aaaabcd")) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, _ = mix(documents)
    taken, target = defaultdict(int), {}
    for r in first.collect():
        assert 0 <= r.copies <= REPEATS and r["size"] == len(r.text.split())
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert taken == pytest.approx(target, rel=0.02)
    again, _ = mix(documents.repartition(7))
    assert first.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0


def test_odd_rows_and_columns(spark, odd_documents, no_documents):
    wide, names = mix(odd_documents)
    assert names["size"] == "size_1" and wide.count() == odd_documents.count()
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.where("size <> 8").count() == 0
    assert mixed_documents(no_documents).count() == 0
