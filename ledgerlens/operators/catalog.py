"""Operators over the transaction-code catalog: editions, filters, summaries and checks.

The catalog is a small reference table (hundreds of codes per fiscal-year edition), so these
operators are plain DataFrame transformations; none of them touches journal entries.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accounts import non_empty
from ..schema import (
    ACCOUNT_CELLS,
    CATALOG_COLUMNS,
    CATEGORY_LABELS,
    CATEGORY_LETTERS,
    PAYLOAD_COLUMNS,
)


def catalog_project(catalog: DataFrame) -> DataFrame:
    """Exactly the key, the position and the nine payload columns, in fixed order.

    Selecting by name makes a missing payload column an analysis error instead of a NULL column.
    """
    return catalog.select(*[F.col(c) for c in CATALOG_COLUMNS])


def catalog_for_year(catalog: DataFrame, year: int) -> DataFrame:
    """One fiscal year's edition; a year without an edition gives no rows."""
    return catalog.where(F.col("fiscal_year") == F.lit(year))


def catalog_fiscal_years(catalog: DataFrame) -> DataFrame:
    """The fiscal years that have an edition, with rank 1 for the newest."""
    years = catalog.select("fiscal_year").distinct()
    return years.select(
        "fiscal_year",
        F.dense_rank().over(Window.orderBy(F.col("fiscal_year").desc())).cast("int").alias("rank"),
    )


def newest_year(catalog: DataFrame) -> int | None:
    """The greatest fiscal year of the catalog, computed by one small aggregate."""
    return catalog.agg(F.max("fiscal_year")).first()[0]


def catalog_latest(catalog: DataFrame) -> DataFrame:
    """The newest edition: rows whose fiscal_year equals the greatest in the table."""
    latest = catalog.agg(F.max("fiscal_year").alias("fiscal_year"))
    return catalog.join(F.broadcast(latest), "fiscal_year", "left_semi")


def category_of(tc: Column) -> Column:
    return F.substring(tc, 1, 1)


def is_reversal(tc: Column) -> Column:
    return tc.endswith("R")


def category_filter(catalog: DataFrame, letters) -> DataFrame:
    """Codes whose first character is one of ``letters`` (case-sensitive); none for an empty list."""
    letters = list(letters or [])
    if not letters:
        return catalog.where(F.lit(False))
    return catalog.where(category_of(F.col("tc")).isin(*letters))


def category_counts(codes: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and category letter A to H: codes, and codes ending in 'R'."""
    letter = category_of(F.col("tc"))
    return (
        codes.where(letter.isin(*CATEGORY_LETTERS))
        .groupBy(*group_cols, letter.alias("letter"))
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(is_reversal(F.col("tc"))).alias("reversed"),
        )
    )


def _category_items() -> Column:
    return F.array(
        *[
            F.struct(F.lit(i).alias("category_pos"), F.lit(letter).alias("letter"), F.lit(label).alias("category"))
            for i, (letter, label) in enumerate(CATEGORY_LABELS)
        ]
    )


def category_frame(spark) -> DataFrame:
    """The eight categories as rows: category_pos, letter, category (label)."""
    return spark.range(1).select(F.inline(_category_items()))


def zero_filled_summary(groups: DataFrame, counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Eight rows per group, one per category, with counts from ``counts`` or zero.

    ``groups`` holds one row per group; each is expanded to the eight categories in place by
    exploding a literal array, so no join of two tables is needed for the frame.
    """
    frame = groups.select(*group_cols, F.inline(_category_items()))
    out = frame.join(counts, group_cols + ["letter"], "left")
    total = F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint")
    reversed_ = F.coalesce(F.col("reversed"), F.lit(0)).cast("bigint")
    return out.select(
        *group_cols,
        "category",
        total.alias("total_records"),
        (total - reversed_).alias("normal"),
        reversed_.alias("reversed"),
    )


def category_summary(catalog: DataFrame) -> DataFrame:
    """Per edition, eight category rows of total, normal and reversed code counts."""
    years = catalog.select("fiscal_year").distinct()
    return zero_filled_summary(years, category_counts(catalog, ["fiscal_year"]), ["fiscal_year"])


def with_twin_group(catalog: DataFrame) -> DataFrame:
    """Adds twin_first (tc of the smallest tc_pos among codes with an equal payload) and twin_size.

    Window partitions use grouping equality, so NULL equals NULL and differs from ''.
    """
    w = Window.partitionBy("fiscal_year", *PAYLOAD_COLUMNS)
    return catalog.withColumn("twin_first", F.min_by("tc", "tc_pos").over(w)).withColumn(
        "twin_size", F.count(F.lit(1)).over(w).cast("int")
    )


def catalog_twins(catalog: DataFrame) -> DataFrame:
    """Codes that share all nine payload values with another code of the same edition."""
    return (
        with_twin_group(catalog)
        .where(F.col("twin_size") >= 2)
        .select("fiscal_year", "tc", F.col("twin_first").alias("group_first"), F.col("twin_size").alias("group_size"))
    )


def budgetary_side(prefix: str = "") -> Column:
    return non_empty(F.col(prefix + "budgetary_debits")) | non_empty(F.col(prefix + "budgetary_credits"))


def proprietary_side(prefix: str = "") -> Column:
    return non_empty(F.col(prefix + "proprietary_debits")) | non_empty(F.col(prefix + "proprietary_credits"))


def payload_complete(prefix: str = "") -> Column:
    return reduce(and_, [F.col(prefix + c).isNotNull() for c in PAYLOAD_COLUMNS])


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Per code: the properties that make searches hide or misclassify it."""
    tc = F.col("tc")
    return catalog.select(
        "fiscal_year",
        "tc",
        (~payload_complete()).alias("null_payload"),
        (~category_of(tc).isin(*CATEGORY_LETTERS)).alias("outside_categories"),
        (~reduce(or_, [non_empty(F.col(c)) for c in ACCOUNT_CELLS])).alias("no_accounts"),
        budgetary_side().alias("budgetary_side"),
        proprietary_side().alias("proprietary_side"),
        is_reversal(tc).alias("is_reversal"),
    )


def reversal_mirror_check(catalog: DataFrame) -> DataFrame:
    """Per reversal code: whether its base code exists and mirrors it with sides swapped."""
    rev = catalog.where(is_reversal(F.col("tc"))).select(
        "fiscal_year", "tc", F.expr("substring(tc, 1, length(tc) - 1)").alias("base_tc"), *ACCOUNT_CELLS
    )
    base = catalog.select(
        "fiscal_year", F.col("tc").alias("base_tc"), *[F.col(c).alias("b_" + c) for c in ACCOUNT_CELLS], F.lit(True).alias("has_base")
    )
    j = rev.join(base, ["fiscal_year", "base_tc"], "left")
    mirrored = reduce(
        and_,
        [
            F.col(f"{ledger}_debits").eqNullSafe(F.col(f"b_{ledger}_credits"))
            & F.col(f"{ledger}_credits").eqNullSafe(F.col(f"b_{ledger}_debits"))
            for ledger in ("budgetary", "proprietary", "memo")
        ],
    )
    has_base = F.coalesce(F.col("has_base"), F.lit(False))
    return j.select(
        "fiscal_year",
        "tc",
        "base_tc",
        has_base.alias("has_base"),
        F.when(has_base, mirrored).alias("mirrored"),
    )


def _edition_pairs(catalog: DataFrame) -> DataFrame:
    """Each edition year with the next older year present (prev_year), for all but the oldest."""
    years = catalog.select("fiscal_year").distinct()
    return years.select(
        "fiscal_year", F.lag("fiscal_year").over(Window.orderBy("fiscal_year")).alias("prev_year")
    ).where(F.col("prev_year").isNotNull())


def edition_diff(catalog: DataFrame) -> DataFrame:
    """Codes added, removed or changed between each edition and the next older one."""
    pairs = F.broadcast(_edition_pairs(catalog))
    new = catalog.join(pairs, "fiscal_year").select(
        "fiscal_year", "prev_year", "tc", *[F.col(c).alias("n_" + c) for c in PAYLOAD_COLUMNS], F.lit(True).alias("in_new")
    )
    old = catalog.join(pairs.withColumnRenamed("fiscal_year", "next_year"), F.col("fiscal_year") == F.col("prev_year")).select(
        F.col("next_year").alias("fiscal_year"),
        "prev_year",
        "tc",
        *[F.col(c).alias("o_" + c) for c in PAYLOAD_COLUMNS],
        F.lit(True).alias("in_old"),
    )
    j = new.join(old, ["fiscal_year", "prev_year", "tc"], "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col("n_" + c).eqNullSafe(F.col("o_" + c)), F.lit(c)) for c in PAYLOAD_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        j.select(
            "fiscal_year",
            "prev_year",
            "tc",
            change.alias("change"),
            F.when(change == "changed", diffs).otherwise(empty).alias("changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )


def code_history(catalog: DataFrame) -> DataFrame:
    """Per code across editions: first and last year, edition count, gaps and content changes."""
    years = catalog.select("fiscal_year").distinct()
    year_rank = years.select("fiscal_year", F.row_number().over(Window.orderBy("fiscal_year")).alias("year_idx"))
    latest = catalog.agg(F.max("fiscal_year").alias("latest_year"))
    w = Window.partitionBy("tc").orderBy("fiscal_year")
    per = catalog.join(F.broadcast(year_rank), "fiscal_year").select(
        "tc",
        "fiscal_year",
        "year_idx",
        F.lag(F.lit(True)).over(w).isNotNull().alias("has_prev"),
        (~reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in PAYLOAD_COLUMNS])).alias("differs"),
    )
    agg = per.groupBy("tc").agg(
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("n_editions"),
        (F.max("year_idx") - F.min("year_idx") + 1).alias("span"),
        F.count_if(F.col("has_prev") & F.col("differs")).cast("int").alias("n_changes"),
    )
    joined = agg.join(F.broadcast(latest), agg["last_year"] == latest["latest_year"], "left")
    return joined.select(
        "tc",
        "first_year",
        "last_year",
        "n_editions",
        (F.col("span") > F.col("n_editions")).alias("gap"),
        "n_changes",
        F.col("latest_year").isNotNull().alias("in_latest"),
    )
