"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import settle


def components(edges: DataFrame) -> DataFrame:
    """Group the nodes of ``edges`` (columns ``a`` and ``b``, longs) that are connected.

    Returns ``node`` and ``component``, the smallest node that can be reached from it. In each
    round every node takes the smallest label among itself, its neighbours and the node that its
    label names, so labels cross long chains in a number of rounds that grows with the
    logarithm of their length. Edges with a null end are left out. Each round is written to the
    shared folder, so a lost executor costs one round.
    """
    edges = edges.where("a is not null and b is not null and a <> b")
    both = settle(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = settle(step.join(jump, "next").select("node", F.least("next", "far").alias("next"), "component"))
        changed = step.where("next <> component").limit(1).count()
        labels = step.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
