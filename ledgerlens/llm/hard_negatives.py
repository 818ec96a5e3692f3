"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

An anchor's positives are its most similar rows of the same label. Its hard negatives are rows of
other labels that come close to a positive, but not so close that they may be unlabelled positives.

Rows are dealt to blocks that hold each dimension as a column. For an anchor the columns are read in the
order of its own largest components. After every few of them the least and the most that the
remaining columns can add bound each row's score, and rows that can no longer be among the first
leave the bitmap of candidates. What remains in the end has its exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import settle

#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
#: Scaled components are held within this bound; sums over 64 of them are then exact as doubles.
LARGEST = 1 << 23
POSITIVES = 5
NEGATIVES = 10
#: A negative scores at least and at most so many hundredths of the positive's score.
LOWEST, HIGHEST = 30, 90
#: Rows of a block: at most so many, and not fewer than the least unless all rows are fewer.
BLOCK_ROWS = 1 << 14
LEAST_ROWS = 1 << 9
#: Columns that are read between two looks at the bounds.
COLUMNS = 8


def vertical_scan(columns: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The first ``k`` rows of each window of scores: their places in ``columns`` and their scores.

    ``columns`` has a line for each dimension. Rows outside the bitmap ``allowed`` don't count. A window is a
    pair of inclusive bounds. Higher scores come first, and of equal ones the smaller id.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack((anchor * columns.min(axis=1), anchor * columns.max(axis=1))), axis=0)[:, order]
    rest = np.concatenate((np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))), axis=1)
    candidates, score = np.flatnonzero(allowed), np.zeros(int(allowed.sum()))
    for begin in range(0, len(order), COLUMNS):
        read = order[begin : begin + COLUMNS]
        score = score + anchor[read] @ columns[np.ix_(read, candidates)]
        least, most = score + rest[0, min(begin + COLUMNS, len(order))], score + rest[1, min(begin + COLUMNS, len(order))]
        keep = np.zeros(len(candidates), dtype=bool)
        for low, high in windows:
            possible = (most >= low) & (least <= high)
            certain = least[(least >= low) & (most <= high)]
            if len(certain) > k:
                possible &= most >= np.partition(certain, len(certain) - k)[len(certain) - k]
            keep |= possible
        candidates, score = candidates[keep], score[keep]
        if not len(candidates):
            break
    for low, high in windows:
        inside = np.flatnonzero((score >= low) & (score <= high))
        first = inside[np.lexsort((ids[candidates[inside]], -score[inside]))[:k]]
        yield candidates[first], score[first].astype(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row for each vector, filled up with zeros to ``width``."""
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(vectors.flatten())
    return out


def _search(k: int, same_label: bool):
    """Rows of each block, then its anchors with their windows, to the first rows of each window."""

    def answers(rows: pa.Table, anchors: pa.RecordBatch) -> pa.RecordBatch:
        width = max(np.asarray(t.column("vector").combine_chunks().value_lengths() if isinstance(t, pa.Table) else t.column("vector").value_lengths()).max()
                    for t in (rows, anchors))
        columns = np.ascontiguousarray(_matrix(rows.column("vector").combine_chunks(), width).T)
        ids, labels = np.asarray(rows.column("vec_id")), np.asarray(rows.column("label"))
        out = []
        for vec_id, label, vector, windows in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
                                                  _matrix(anchors.column("vector"), width), anchors.column("windows").to_pylist(), strict=True):
            allowed = (labels == label) & (ids != vec_id) if same_label else labels != label
            limits = np.array([(w["low"], w["high"]) for w in windows])
            for number, (found, scores) in enumerate(vertical_scan(columns, ids, allowed, vector, limits, k)):
                out += [(vec_id, number, other, score) for other, score in zip(ids[found].tolist(), scores.tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        return pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                               names=["anchor_id", "number", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            # The batch is sorted by block, and within a block rows come before anchors.
            key = np.asarray(batch.column("block")).astype(np.int64) * 2 + np.asarray(batch.column("is_anchor"))
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, stop in zip(edges, edges[1:], strict=False):
                part = batch.slice(start, stop - start)
                if key[start] >> 1 != block:
                    held, block = [], key[start] >> 1
                if not key[start] & 1:
                    held.append(part)
                elif held:
                    yield answers(pa.Table.from_batches(held), part)

    return run


def _first_rows(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """Search all blocks for every anchor and keep the first ``k`` rows of each window, with their rank."""
    n = max(blocks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    windows = "array<struct<low: double, high: double>>"
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("is_anchor"), "vec_id", "label", "vector",
                        F.lit(None).cast(windows).alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("is_anchor"), "vec_id", "label", "vector",
                           F.col("windows").cast(windows).alias("windows"))
    found = (dealt.unionByName(asked).repartition(n, "block").sortWithinPartitions("block", "is_anchor")
             .mapInArrow(_search(k, same_label), "anchor_id long, number int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its positives, the first rows of other labels within a window of scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on these. A score is the
    inner product of the scaled components. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or without a vector of finite numbers, take no part. A shorter vector
    ends in zeros. Of rows with the same id the one with the smallest label, then vector, counts. Every anchor is held against
    every row, block by block, so the work grows with anchors times rows; no list does.
    """
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("one")).select("vec_id", "one.*"))
    rows = settle(rows)
    count = rows.count()
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-count // BLOCK_ROWS), min(partitions, count // LEAST_ROWS))

    anchors = rows.where("asks")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = settle(_first_rows(rows, anchors.withColumn("windows", everything), blocks, positives, True))
    # Integer bounds of the window that each positive opens.
    low, high = F.ceil(F.col("score") * lowest / 100), F.floor(F.col("score") * highest / 100)
    opened = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", low.cast("double").alias("low"), high.cast("double").alias("high")))).alias("opened"))
    asked = anchors.join(opened, "vec_id").withColumn("windows", F.transform("opened", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))))
    far = _first_rows(rows, asked, blocks, negatives, False)
    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
