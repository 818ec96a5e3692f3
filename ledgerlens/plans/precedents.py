"""How reviewers had coded lines with the same accounts before a line was loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.entries import entries_ingest_split, normalize_accounts, with_signature
from ..session import settle_if_shared
from ..sources.tables import read_entry_lines, read_entry_reviews, read_upload_batches
from .batches import LINE_COLUMNS

ALIKE = ["sig_debits", "sig_credits"]
LINE = ["batch_id", "line_no"]


def code_changes(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """When the codes given to alike lines changed: ``change`` lines got or lost the code ``tc`` at ``time``.

    A line's later review takes its earlier code back.
    """
    order = Window.partitionBy(*LINE).orderBy("reviewed_at")
    codes = (reviews.select(*LINE, "reviewed_at", "assigned_tc").dropDuplicates([*LINE, "reviewed_at"])
             .withColumns({"again": F.row_number().over(order) > 1, "earlier": F.lag("assigned_tc").over(order)}))
    got = F.struct(F.col("assigned_tc").alias("tc"), F.lit(1).alias("change"))
    lost = F.struct(F.col("earlier").alias("tc"), F.lit(-1).alias("change"))
    changes = codes.select(*LINE, F.col("reviewed_at").alias("time"), F.inline(F.when(F.col("again"), F.array(got, lost)).otherwise(F.array(got))))
    return (lines.select(*LINE, *ALIKE).join(changes, LINE).groupBy(*ALIKE, "tc", "time").agg(F.sum("change").alias("change")))


def last_changes(times: DataFrame, changes: DataFrame) -> DataFrame:
    """For each signature and time in ``times``, when its codes last changed before: ``since``. Times before any change are left out.

    The latest change is looked for within the day and among earlier days, so that the history of a very common
    signature is never gathered in one place. At equal times a change comes later.
    """
    changed = changes.select(*ALIKE, "time").distinct().withColumn("changed", F.col("time"))
    both = times.withColumn("changed", F.lit(None).cast("timestamp")).unionByName(changed).withColumn("day", F.date_trunc("day", "time"))
    earlier_days = Window.partitionBy(*ALIKE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*ALIKE, "day").agg(F.max("changed").alias("last")).select(*ALIKE, "day", F.max("last").over(earlier_days).alias("before"))
    within = Window.partitionBy(*ALIKE, "day").orderBy("time", F.col("changed").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = both.withColumn("so_far", F.max("changed").over(within)).where(F.col("changed").isNull())
    return asked.join(days, [*ALIKE, "day"]).select(*ALIKE, "time", F.coalesce("so_far", "before").alias("since")).where("since is not null")


def counts_since(times: DataFrame, changes: DataFrame) -> DataFrame:
    """For each signature and time of a change in ``times`` (``since``): ``total`` lines with a code from then on, and the two most frequent codes, ``top``.

    Sums run over whole days first and then within one day, like in ``last_changes``.
    """
    asked = times.join(changes.select(*ALIKE, "tc").distinct(), ALIKE).select(*ALIKE, "tc", F.col("since").alias("time"), F.lit(0).alias("change"), F.lit(True).alias("asked"))
    both = asked.unionByName(changes.withColumn("asked", F.lit(False))).withColumn("day", F.date_trunc("day", "time"))
    code = [*ALIKE, "tc"]
    earlier_days = Window.partitionBy(*code).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*code, "day").agg(F.sum("change").alias("sum")).select(
        *[F.col(c).alias(f"_{c}") for c in (*code, "day")], F.coalesce(F.sum("sum").over(earlier_days), F.lit(0)).alias("before"))
    within = Window.partitionBy(*code, "day").orderBy("time", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("so_far", F.sum("change").over(within)).where("asked")
    same = (F.col("tc").eqNullSafe(F.col("_tc")) & (F.col("day") == F.col("_day"))
            & (F.col("sig_debits") == F.col("_sig_debits")) & (F.col("sig_credits") == F.col("_sig_credits")))
    counts = running.join(days, same).select(*ALIKE, F.col("time").alias("since"), "tc", (F.col("before") + F.col("so_far")).alias("n")).where("n > 0")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), F.col("tc").isNull().alias("no_code"), "tc")))  # one for each code at most
    return counts.groupBy(*ALIKE, "since").agg(F.sum("n").alias("total"), F.slice(ranked, 1, 2).alias("top"))


def precedents(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each line with precedents: their number, their most frequent code, and how many have it.

    ``lines`` has the signature columns and ``loaded_at``. Codes are counted once for each change that a line was loaded
    after, not for each load. A line's own review is taken out of the counts of its signature; this can only bring
    the second most frequent code to the front.
    """
    changes = settle_if_shared(code_changes(lines, reviews))
    since = settle_if_shared(last_changes(lines.select(*ALIKE, F.col("loaded_at").alias("time")).distinct(), changes))
    counts = counts_since(since.select(*ALIKE, "since").distinct(), changes)
    own = (reviews.select(*LINE, "reviewed_at", "assigned_tc").join(lines.select(*LINE, "loaded_at"), LINE).where("reviewed_at < loaded_at")
           .groupBy(*LINE).agg(F.max(F.struct("reviewed_at", F.col("assigned_tc").alias("tc"))).alias("own")))

    def without_own(code: Column) -> Column:
        mine = F.col("own").isNotNull() & code["tc"].eqNullSafe(F.col("own.tc"))
        return F.struct((code["minus_n"] + mine.cast("int")).alias("minus_n"), code["no_code"].alias("no_code"), code["tc"].alias("tc"))

    others = F.filter(F.transform("top", without_own), lambda c: c["minus_n"] < 0)
    known = since.join(counts, [*ALIKE, "since"]).select(*ALIKE, "time", "total", "top")
    found = (lines.select(*LINE, *ALIKE, F.col("loaded_at").alias("time")).join(own, LINE, "left").join(known, [*ALIKE, "time"])
             .select(*LINE, F.array_min(others).alias("usual"), (F.col("total") - F.col("own").isNotNull().cast("int")).alias("n_precedents")))
    return found.where("usual is not null").select(*LINE, F.col("usual.tc").alias("usual_tc"), (-F.col("usual.minus_n")).alias("n_usual"), "n_precedents")


def review_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line with the code that reviewers had mostly given to lines with the same accounts before it came in."""
    accepted, _ = entries_ingest_split(read_entry_lines(spark, data_dir).select(*LINE_COLUMNS), read_upload_batches(spark, data_dir))
    lines = with_signature(normalize_accounts(accepted)).select(*LINE, *ALIKE, "loaded_at")
    return precedents(settle_if_shared(lines), read_entry_reviews(spark, data_dir))
