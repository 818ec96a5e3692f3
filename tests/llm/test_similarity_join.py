"""The similarity join against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from ledgerlens.llm import similarity_join
from ledgerlens.llm.components import components
from ledgerlens.llm.similarity_join import keep_one_of_each, similar_documents


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _all_pairs(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    root, links = {i: i for i, _ in rows}, Counter()
    pairs = [(a, b) for n, (a, x) in enumerate(sets) for b, y in sets[:n] if x and y and len(x & y) >= 0.8 * len(x | y)]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (root[i], links[i]) for i, _ in rows}


def _documents(seed):
    rng = random.Random(seed)
    rows, texts = [], []
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 4, 5, 30, 120, 300]))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    rows += list(enumerate(texts))
    return rows


@pytest.mark.parametrize("settings", [{}, {"SMALL_BUCKET": 3}])
def test_equals_all_pairs(spark, monkeypatch, settings):
    """Also with buckets so small that they are split again and again."""
    for name, value in settings.items():
        monkeypatch.setattr(similarity_join, name, value)
    rows = _documents(1)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _all_pairs(rows)


def test_large_groups_are_compared_in_blocks():
    """The blocks of one group, put together, give the links of the whole group."""
    import numpy as np
    import pandas as pd

    rng = random.Random(2)
    base = [rng.randrange(2**32) for _ in range(60)]
    sets = [np.unique(np.array([*base[: rng.randrange(40, 60)], *(rng.randrange(2**32) for _ in range(3))], dtype=np.uint32)) for _ in range(40)]
    frame = pd.DataFrame({"doc_id": range(40), "copies": 1, "block": [i % 3 for i in range(40)], "shingles": [s.tobytes() for s in sets]})
    whole = similarity_join._link(frame.assign(block=0)).set_index("doc_id")["links"]
    parts = [similarity_join._link(frame[frame.block.isin([a, b])]) for a in range(3) for b in range(a, 3)]
    assert pd.concat(parts).groupby("doc_id")["links"].sum().equals(whole)
    exact = [sum(len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b)) for b in sets) - 1 for a in sets]
    assert whole.tolist() == exact and max(exact) > 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 3), (None, 5), (9, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 3: 3, 7: 3, 9: 3}


def test_odd_rows_and_columns(spark, odd_documents, no_documents):
    got = sorted(((r.doc_id or 0, r.class_id, r.n_links) for r in similar_documents(odd_documents).collect()), key=str)
    assert got == sorted([(1, 1, 3), (1, 1, 3), (2, 1, 3), (9, 1, 3), (3, 3, 0), (4, 4, 0), (5, 5, 0), (0, None, 0), (6, 6, 0), (7, 7, 0), (8, 8, 0)], key=str)
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]
    assert similar_documents(no_documents).count() == 0 and keep_one_of_each(no_documents).count() == 0


def test_documents_that_share_an_id_stay_apart(spark):
    texts = [" ".join(f"{c}{i}" for i in range(50)) for c in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (3, texts[2] + " more"), (1, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, keep_one_of_each(frame).collect())) == [(1, texts[0]), (1, texts[1]), (2, texts[2])]
    assert sorted(r.n_links for r in similar_documents(frame).collect()) == [1] * 6
