"""Audit reports derived from analysed lines (the rows of a batch analysis).

Every report is an aggregation over the analysed lines, optionally joined to a small
dimension (entities, batches, the newest edition). Counting is partial-aggregated before the
shuffle, so a hot entity or batch only costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..schema import (
    CATEGORY_LETTERS,
    CLOSE_MATCHES,
    CREDIT_SLOTS,
    DEBIT_SLOTS,
    EXACT_MATCHES,
    MISSING_BUDGETARY,
    MISSING_PROPRIETARY,
)
from .catalog import category_frame


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _zero(cols: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def _match_counts() -> list[Column]:
    mt = F.col("match_type")
    return [
        F.count(F.lit(1)).alias("n_lines"),
        _count(mt == EXACT_MATCHES).alias("n_exact"),
        _count(mt == CLOSE_MATCHES).alias("n_close"),
        _count(mt.isNull()).alias("n_unmatched"),
    ]


def concern_by_entity(analysis: DataFrame, entities: DataFrame) -> DataFrame:
    pc = F.col("potential_concern")
    counts = analysis.groupBy("entity_id").agg(
        *_match_counts(),
        _count(pc == MISSING_PROPRIETARY).alias("n_missing_proprietary"),
        _count(pc == MISSING_BUDGETARY).alias("n_missing_budgetary"),
    )
    cols = ["n_lines", "n_exact", "n_close", "n_unmatched", "n_missing_proprietary", "n_missing_budgetary"]
    return entities.select("entity_id", "entity_code", "entity_name").join(counts, "entity_id", "left").select(
        "entity_id", "entity_code", "entity_name", *_zero(cols)
    )


def concern_by_batch(analysis: DataFrame, batches: DataFrame) -> DataFrame:
    counts = analysis.groupBy("batch_id").agg(
        *_match_counts(), _count(F.col("potential_concern") != "").alias("n_concern")
    )
    cols = ["n_lines", "n_exact", "n_close", "n_unmatched", "n_concern"]
    return batches.select("batch_id", "entity_id", "uploaded_at").join(counts, "batch_id", "left").select(
        "batch_id", "entity_id", "uploaded_at", *_zero(cols)
    )


def department_concern_rollup(analysis: DataFrame, entities: DataFrame) -> DataFrame:
    per_entity = analysis.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_lines"), _count(F.col("potential_concern") != "").alias("n_concern")
    )
    j = per_entity.join(entities.select("entity_id", "department"), "entity_id")
    out = j.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_concern").cast("bigint").alias("n_concern"),
    )
    return out.withColumn("concern_rate", F.col("n_concern") / F.col("n_lines"))


def concern_monthly_trend(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("entity_id", month_start(F.col("posted_on")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _count(F.col("match_type").isNull()).alias("n_unmatched"),
        _count(F.col("potential_concern") != "").alias("n_concern"),
    )


def cited_lists(analysis: DataFrame, *by: str) -> DataFrame:
    """Lines counted (``n``) by their list of codes and the columns ``by``.

    Few lists differ, so exploding these groups costs far less than exploding lines.
    """
    cited = analysis.where(F.col("matching_tcs").isNotNull())
    return cited.groupBy("matching_tcs", *by).agg(F.count(F.lit(1)).alias("n"))


def cited_pairs(lists: DataFrame) -> DataFrame:
    """One row per (group of lines, cited code)."""
    return lists.withColumn("tc", F.explode(F.split("matching_tcs", ", "))).drop("matching_tcs")


def tc_usage_counts(analysis: DataFrame, edition: DataFrame) -> DataFrame:
    pairs = cited_pairs(cited_lists(analysis, "entity_id", "match_type", "n_codes"))

    def lines(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    counts = pairs.groupBy("tc").agg(
        lines(F.col("match_type") == EXACT_MATCHES).alias("n_exact"),
        lines(F.col("match_type") == CLOSE_MATCHES).alias("n_close"),
        lines(F.col("n_codes") == 1).alias("n_sole"),
        F.count_distinct("entity_id").alias("n_entities"),
    )
    return edition.select("tc", "tc_pos").join(counts, "tc", "left").select(
        "tc", "tc_pos", *_zero(["n_exact", "n_close", "n_sole", "n_entities"])
    )


def unused_codes(analysis: DataFrame, edition: DataFrame) -> DataFrame:
    used = cited_pairs(cited_lists(analysis)).select("tc").distinct()
    return edition.join(used, "tc", "left_anti").select(
        "tc", "tc_pos", "description", F.substring("tc", 1, 1).isin(*CATEGORY_LETTERS).alias("in_categories")
    )


def side_values(lines: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per (line, side, distinct non-empty normalised slot value)."""
    sides = F.array(
        F.struct(F.lit("debit").alias("side"), F.array(*[F.col(s) for s in DEBIT_SLOTS]).alias("vals")),
        F.struct(F.lit("credit").alias("side"), F.array(*[F.col(s) for s in CREDIT_SLOTS]).alias("vals")),
    )
    per_side = lines.select(*id_cols, F.inline(sides))
    return per_side.select(
        *id_cols, "side", F.explode(F.array_distinct(F.filter("vals", lambda v: v != ""))).alias("account")
    )


def top_k_per_side(counts: DataFrame, value_col: str, count_col: str, k: int) -> DataFrame:
    """The k values with most lines per side (ties to the smaller value), ranked from 1.

    A row_number filter becomes a per-partition group limit before the shuffle, so each
    partition sends at most k rows per side.
    """
    w = Window.partitionBy("side").orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("side", "rank", value_col, count_col)


def unmatched_account_top(analysis: DataFrame, k: int = 25) -> DataFrame:
    unmatched = analysis.where(F.col("match_type").isNull())
    vals = side_values(unmatched, ["batch_id", "line_no"])
    counts = vals.groupBy("side", "account").agg(F.count(F.lit(1)).alias("n_lines"))
    return top_k_per_side(counts, "account", "n_lines", k)


def ambiguous_entries(analysis: DataFrame, min_codes: int = 3) -> DataFrame:
    return analysis.where(F.col("n_codes") >= min_codes).select(
        "batch_id", "line_no", "match_type", F.col("n_codes").cast("int"),
        F.substring_index("matching_tcs", ", ", 1).alias("first_tc"),
    )


def matched_category_summary(analysis: DataFrame) -> DataFrame:
    pairs = cited_pairs(cited_lists(analysis).withColumn("list", F.col("matching_tcs")))
    pairs = pairs.withColumn("letter", F.substring("tc", 1, 1)).where(F.col("letter").isin(*CATEGORY_LETTERS))
    # Per list and category first, where each line of the group counts once.
    per_list = pairs.groupBy("list", "letter").agg(
        F.any_value("n").alias("n"), F.count(F.lit(1)).alias("codes"), F.count_if(F.col("tc").endswith("R")).alias("reversals")
    )
    counts = per_list.groupBy("letter").agg(
        F.sum(F.col("n") * F.col("codes")).alias("total_records"),
        F.sum(F.col("n") * F.col("reversals")).alias("reversed"),
        F.sum("n").alias("n_lines"),
    )
    frame = category_frame(analysis.sparkSession)
    j = frame.join(counts, "letter", "left")
    total = F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint")
    reversed_ = F.coalesce(F.col("reversed"), F.lit(0)).cast("bigint")
    return j.select(
        "category",
        total.alias("total_records"),
        (total - reversed_).alias("normal"),
        reversed_.alias("reversed"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def entity_category_mix(analysis: DataFrame) -> DataFrame:
    cat = F.substring(F.substring_index("matching_tcs", ", ", 1), 1, 1)
    counts = analysis.groupBy("entity_id", cat.alias("category")).agg(F.count(F.lit(1)).alias("n_lines"))
    totals = counts.groupBy("entity_id").agg(F.sum("n_lines").alias("_total"))
    return counts.join(totals, "entity_id").select(
        "entity_id", "category", "n_lines", (F.col("n_lines") / F.col("_total")).alias("share")
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest review of each (batch_id, line_no); copies tied on reviewed_at are identical."""
    rest = [c for c in reviews.columns if c not in ("batch_id", "line_no", "reviewed_at")]
    m = reviews.groupBy("batch_id", "line_no").agg(F.max(F.struct("reviewed_at", *rest)).alias("_m"))
    return m.select("batch_id", "line_no", "_m.*")


def review_agreement(analysis: DataFrame, reviews: DataFrame) -> DataFrame:
    rv = latest_reviews(reviews).select("batch_id", "line_no", "assigned_tc")
    j = analysis.select("batch_id", "line_no", "match_type", "matching_tcs").join(rv, ["batch_id", "line_no"])
    codes = F.split(F.col("matching_tcs"), ", ")
    return j.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        _count(F.coalesce(F.array_contains(codes, F.col("assigned_tc")), F.lit(False))).alias("n_in_matches"),
        _count(F.coalesce(F.substring_index("matching_tcs", ", ", 1) == F.col("assigned_tc"), F.lit(False))).alias(
            "n_first"
        ),
        _count(F.col("assigned_tc").isNull()).alias("n_no_code"),
    )


def review_sample(analysis: DataFrame, k: int = 200, seed: int | None = None) -> DataFrame:
    """Up to k lines per match type, uniformly at random without replacement.

    Each line gets a random key and each stratum keeps its k smallest keys; the row_number
    filter is applied per partition before the shuffle, so no stratum is gathered whole.
    """
    keyed = analysis.select("batch_id", "line_no", "match_type", "matching_tcs", F.rand(seed).alias("_r"))
    w = Window.partitionBy("match_type").orderBy("_r", "batch_id", "line_no")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_r", "_n")


def approx_codes_per_line_quantiles(analysis: DataFrame, accuracy: int = 10_000) -> DataFrame:
    qs = [0.5, 0.9, 0.99, 0.999]
    n = F.coalesce(F.col("n_codes"), F.lit(0)).cast("double")
    row = analysis.agg(F.percentile_approx(n, qs, accuracy).alias("v"))
    items = F.array(*[F.struct(F.lit(q).alias("q"), F.get(F.col("v"), i).alias("value")) for i, q in enumerate(qs)])
    return row.select(F.inline(items)).select(F.col("q").cast("double"), F.col("value").cast("double"))
