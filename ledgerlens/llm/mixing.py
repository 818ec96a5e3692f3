"""Mixing sources to target weights by weighted fair queueing.

The documents of each source wait in a queue in shuffled order, once for every time they may be
repeated. A document's virtual finish time is the number of words its queue has sent by then,
divided by the source's target. Served in the order of finish times, every source approaches its
target at the same pace, so the mix can be cut wherever the budget ends. Documents are taken whole;
half of a document's own words count for its time, so a long one at the end is taken if most of it
fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import free_name, read_table, settle

#: Weights of the sources in code point order, repeated as often as needed; no source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words.
BUDGET_SHARE = 1.5
#: Times that a document may be taken.
REPEATS = 2
#: Parts in which each queue is shuffled and summed, so that no task holds a whole source.
CELLS = 4096
#: Steps of virtual time by which the mix is ranged; only the step in which the budget ends is sorted.
STEPS = 4096


def n_words(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the budget among sources by weight, none above ``REPEATS`` times its own words.

    ``sizes`` has ``no_source``, ``source`` and ``source_size``, one row for each source; the
    result adds ``target``. What a source can't take goes to the others by their weights: sources
    are filled in the order in which they reach their limit, until the rest fits under theirs.
    """
    rank = F.row_number().over(Window.orderBy("no_source", "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int"))
    most = (REPEATS * F.col("source_size")).cast("double")
    weighed = sizes.withColumns({"weight": weight, "most": most}).withColumn("full_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("full_at", "no_source", "source")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = BUDGET_SHARE * F.sum("source_size").over(every)
    level = weighed.withColumn("level", (budget - before) / waiting)
    last = F.first(F.when(F.col("full_at") > F.col("level"), F.col("level")), ignorenulls=True).over(every)
    return (level.withColumn("last", last)
            .withColumn("target", F.when(F.col("full_at") <= F.col("level"), F.col("most")).otherwise(F.col("weight") * F.col("last")))
            .select("no_source", "source", "source_size", "target"))


def mix(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, dict[str, str]]:
    """Add to each document how often the mix takes it.

    Returns all rows of ``documents`` with new columns, and the names of those columns by what
    they hold: ``size`` (words), ``source_size`` and ``target`` (words of its source), ``copies``
    (0 to ``REPEATS``) and ``finish`` (virtual time of the first copy). Null sources are one
    source. Null and blank texts have no words; they cost nothing and are taken like the documents
    they wait between. The shuffle depends on the ids alone, so the same rows give the same mix.
    """
    new = {k: free_name(documents, k) for k in
           ("size", "source_size", "target", "copies", "finish", "no_source", "source_key", "turn", "cell", "before", "sent")}
    size, turn, sent = F.col(new["size"]), F.col(new["turn"]), F.col(new["sent"])
    queued = documents.withColumns({
        new["size"]: n_words(documents[text]),
        new["no_source"]: documents[source].isNull(),
        new["source_key"]: F.coalesce(documents[source].cast("string"), F.lit("")),
        new["turn"]: F.xxhash64(F.lit("mix"), documents[doc_id]),
    }).withColumn(new["cell"], F.pmod(turn, F.lit(CELLS)))
    key = [new["no_source"], new["source_key"], new["cell"]]

    cells = settle(queued.groupBy(*(F.col(new[k]).alias(k) for k in ("no_source", "source_key", "cell"))).agg(F.sum(size).alias("words")))
    sizes = cells.groupBy("no_source", F.col("source_key").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes).withColumnRenamed("source", "source_key")
    earlier = Window.partitionBy("no_source", "source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = (cells.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .join(targets, ["no_source", "source_key"]).drop("words"))
    plan = settle(plan.select(*(F.col(k).alias(new[k]) for k in plan.columns)))

    def timed(frame: DataFrame) -> tuple[DataFrame, list[Column]]:
        within = Window.partitionBy(*key).orderBy(new["turn"], frame[doc_id]).rowsBetween(Window.unboundedPreceding, 0)
        frame = frame.join(plan, key).withColumn(new["sent"], F.col(new["before"]) + F.sum(size).over(within))
        target = F.col(new["target"])
        return frame, [F.when(target > 0, (sent - size / 2 + k * F.col(new["source_size"])) / target).otherwise(F.lit(0.0)) for k in range(REPEATS)]

    narrow, times = timed(queued.select(doc_id, new["size"], new["turn"], *key))
    served = settle(narrow.select(size.alias("size"), F.explode(F.array(*times)).alias("finish")))
    end = _last_time(served, BUDGET_SHARE)

    wide, times = timed(queued)
    copies = reduce(lambda a, b: a + b, ((t <= F.lit(end)).cast("int") for t in times))
    wide = wide.withColumns({new["copies"]: copies, new["finish"]: times[0]})
    return wide.drop(*(new[k] for k in ("no_source", "source_key", "turn", "cell", "before", "sent"))), new


def _last_time(served: DataFrame, share: float) -> float:
    """The latest finish time up to which the words served stay within the budget."""
    step = F.least(F.floor(F.col("finish") * STEPS), F.lit(2 * STEPS))
    steps = served.groupBy(step.alias("step")).agg(F.sum("size").alias("words"))
    total = served.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] / REPEATS
    order = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    over = (steps.withColumn("sum", F.sum("words").over(order)).where(F.col("sum") > share * total)
            .orderBy("step").select("step", F.col("sum") - F.col("words")).first())
    if over is None:
        return float("inf")
    until = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (served.where(step == over[0]).withColumn("sum", F.sum("size").over(until))
            .where(F.col("sum") + over[1] <= share * total).agg(F.max("finish")).first()[0])
    return last if last is not None else float(over[0]) / STEPS - 1e-12


def mixed_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they were."""
    wide, new = mix(documents, doc_id, text, source)
    again = free_name(wide, "again")
    taken = wide.where(F.col(new["copies"]) > 0)
    return taken.withColumn(again, F.explode(F.sequence(F.lit(1), F.col(new["copies"])))).select(*documents.columns)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words the mix takes."""
    wide, _ = mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return wide.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish")
