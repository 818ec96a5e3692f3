"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np

from ledgerlens.llm import hard_negatives as module
from ledgerlens.llm.hard_negatives import hard_negatives, vertical_scan

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank string"


def _expected(rows, is_anchor, positives=5, negatives=10):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(n, m) for n, m, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(window[:negatives], 1)]
    return sorted(out)


def _rows(n, width, seed):
    """Made-up vectors around a few centres, with equal ones and odd values."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [float(np.float32(c + rng.gauss(0, 0.6))) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, i % 3, rows[7][2]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    return rows + [(n + 50, None, rows[0][2]), (n + 60, 1, None), (n + 70, 1, []), (n + 80, 1, [nan] * width), (n + 90, 1, [inf] * width),
                   (n + 100, 1, [None] * width), (None, 1, rows[0][2]), (n + 110, 2, rows[3][2][:3]), (n + 120, 2, [0.0] * width)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAST_ROWS", 64)
    rows = _rows(300, 20, 4)
    frame = spark.createDataFrame([(*r, "kept", "kept") for r in rows], SCHEMA)
    got = hard_negatives(frame.repartition(3), frame["vec_id"] % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 10 == 0)


def test_repeated_rows_and_none(spark):
    rows = _rows(60, 5, 5)
    frame = spark.createDataFrame([(*r, "kept", "kept") for r in rows], SCHEMA)
    got = hard_negatives(frame.union(frame), frame["vec_id"] % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 10 == 0)
    assert hard_negatives(frame.limit(0), frame["vec_id"] % 10 == 0).count() == 0


def test_scan_drops_rows_early():
    rng = np.random.default_rng(1)
    columns = np.floor(rng.normal(size=(64, 500)) * 50)
    anchor = np.floor(rng.normal(size=64) * 50)
    scores = anchor @ columns
    best = np.lexsort((np.arange(500), -scores))
    windows = np.array([(-np.inf, np.inf), (0, 2000), (1e9, 2e9)])
    found = [places.tolist() for places, _ in vertical_scan(columns, np.arange(500), np.ones(500, dtype=bool), anchor, windows, 4)]
    inside = [i for i in best if 0 <= scores[i] <= 2000]
    assert found == [best[:4].tolist(), inside[:4], []]
