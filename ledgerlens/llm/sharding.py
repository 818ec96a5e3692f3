"""Dealing documents out to shards of nearly equal size, with equal texts in one shard.

Groups of equal texts are laid out in the order of their hashes and cut into contiguous runs. The
smallest capacity that holds every run is found by search: a capacity is feasible if shards filled
greedily up to it, one after the other, take all groups. Only a few totals reach the driver; the
groups themselves stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import free_name, read_table, settle

SHARDS = 8
#: Capacities tried at once in each round of the search.
TRIED = 16
#: Parts in which the documents of a shard are numbered.
CELLS = 1024


def text_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8 plus one; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_group(text: Column) -> Column:
    """A number that equal texts share; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def group_ends(documents: DataFrame, text: str) -> DataFrame:
    """The groups of equal texts with their ``size`` and where each ends (``stop``) when laid end to end."""
    groups = documents.groupBy(text_group(F.col(text)).alias("group")).agg(F.sum(text_bytes(F.col(text))).alias("size"))
    groups = settle(groups.withColumn("cell", F.shiftright("group", 52)))
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = groups.groupBy("cell").agg(F.sum("size").alias("sum")).select("cell", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("cell").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    return settle(groups.join(cells, "cell").select("group", "size", (F.col("before") + F.sum("size").over(within)).alias("stop")))


def _last_stops(ends: DataFrame, limits: list[int]) -> list[int]:
    """For each limit, the last place up to it where a group ends; 0 if there is none."""
    row = ends.agg(*(F.max(F.when(F.col("stop") <= limit, F.col("stop"))).alias(f"l{i}") for i, limit in enumerate(limits))).first()
    return [stop or 0 for stop in row]


def smallest_capacity(ends: DataFrame, shards: int, total: int, largest: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs hold all groups."""
    low = max(-(-total // shards), largest)  # no smaller capacity can do
    high = -(-total // shards) + largest  # this one always does
    while low < high:
        tried = sorted({low + (high - low) * i // TRIED for i in range(TRIED)})
        at = [0] * len(tried)
        for _ in range(shards - 1):
            at = _last_stops(ends, [place + capacity for place, capacity in zip(at, tried, strict=True)])
        feasible = [total - place <= capacity for place, capacity in zip(at, tried, strict=True)]
        first = feasible.index(True) if True in feasible else len(tried)
        low, high = (tried[first - 1] + 1 if first else low), (tried[first] if first < len(tried) else high)
    return high


def shard_cuts(ends: DataFrame, shards: int) -> list[int]:
    """The last group of each shard but the final one, under the smallest capacity.

    Within that capacity each cut is placed as near to its even share as the rest allows.
    """
    total, largest = ends.agg(F.sum("size"), F.max("size")).first()
    if not total:
        return []
    capacity = smallest_capacity(ends, shards, total, largest)
    needed = [total]  # the first place where each shard may end if the later ones are to hold the rest
    for _ in range(shards - 1):
        reach = needed[0] - capacity
        needed.insert(0, ends.where(F.col("stop") >= reach).agg(F.min("stop")).first()[0] if reach > 0 else 0)
    places = [0]
    for shard in range(shards - 1):
        even = max(total * (shard + 1) // shards, needed[shard])
        places += _last_stops(ends, [min(places[-1] + capacity, even)])
    found = {row["stop"]: row["group"] for row in ends.where(F.col("stop").isin(places[1:])).select("stop", "group").collect()}
    return [found.get(place, -(1 << 63)) for place in places[1:]]


def shard_documents(documents: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add each document's ``shard`` (from 0) and ``slot`` in it (gapless from 0).

    Shards are near equal in bytes; equal texts share a shard, so one very common text can make
    its shard larger. Null texts count as empty and every document as one byte more than its
    text. Documents lie in a shard in the order of their ids' hashes. Where ``documents`` has
    columns of these names, the new ones get a number after the name.
    """
    cuts = shard_cuts(group_ends(documents.select(text), text), shards)
    shard, slot = free_name(documents, "shard"), free_name(documents, "slot")
    after = [(text_group(documents[text]) > cut).cast("int") for cut in cuts]
    cell, before = free_name(documents, "cell"), free_name(documents, "before")
    dealt = documents.withColumns({shard: sum(after, F.lit(0)), cell: F.pmod(F.xxhash64(documents[doc_id]), F.lit(CELLS))})
    earlier = Window.partitionBy(shard).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = dealt.groupBy(shard, cell).agg(F.count(F.lit(1)).alias("n")).select(shard, cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(shard, cell).orderBy(documents[doc_id])
    return (dealt.join(cells, [shard, cell]).withColumn(slot, F.col(before) + F.row_number().over(within) - 1)
            .select(*documents.columns, shard, slot))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and a checksum of its text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(documents).select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
