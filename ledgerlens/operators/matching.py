"""The matching engine: requests (term sets) and the catalog codes they match.

A *request* is one row holding the terms to match: a lookup typed by a user, or the distinct
signature of many journal entries. Every request carries

* its key columns (whatever identifies it to the caller),
* ``fiscal_year``: the edition to search,
* ``debit_terms`` / ``credit_terms``: arrays of terms ('' does not constrain),
* ``categories``: allowed first letters of codes, or NULL for no restriction,
* ``kw``: a keyword pattern searched in description and comment, or NULL for none.

The exact tier (level 0) uses the terms as given. The close tier drops the last 1..depth
characters of every term together, one level per character, and keeps for each payload twin
group the code with the smallest (level, tc_pos). Requests of plain terms are answered from the term
index; those with patterns or keywords are theta-joined to the catalog. The catalog side of every join is a broadcast of
a few hundred rows per edition, so the join is a broadcast hash join on ``fiscal_year`` with the
account rule as its residual condition (a nested-loop join over the broadcast when the year is a
constant). A catalog whose measured bytes exceed one broadcast is cut into blocks that every request
meets in turn. Requests are hash-partitioned by key once, before the join, and all predicates are
built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accounts import shorten
from ..functions.patterns import account_match, compiles, is_literal, keyword_match, term_is_valid
from ..schema import CREDIT_CELLS, DEBIT_CELLS, PAYLOAD_COLUMNS, SLOT_TERMS
from ..session import settle_if_shared
from .catalog import budgetary_side, category_of, payload_complete, proprietary_side
from .term_index import all_literal, literal_pairs

# Text of the catalog that one broadcast may hold. Real catalogs take up a few megabytes.
BROADCAST_BYTES = 64 << 20

# What a matched code carries from the catalog.
CODE_FIELDS = ["tc", "tc_pos", "c_two_ledger", "c_one_side", "c_twin"]


def prepare_catalog(catalog: DataFrame, with_text: bool) -> DataFrame:
    """The catalog columns matching needs, with per-code flags computed once.

    ``c_twin`` identifies a payload twin group (the smallest tc_pos of the group). Description
    and comment are kept only when ``with_text`` (keyword searches need them).
    """
    twin = F.min("tc_pos").over(Window.partitionBy("fiscal_year", *PAYLOAD_COLUMNS))
    b, p = budgetary_side(), proprietary_side()
    cols = [
        F.col("fiscal_year").alias("c_year"),
        "tc",
        "tc_pos",
        category_of(F.col("tc")).alias("c_letter"),
        payload_complete().alias("c_complete"),
        (b & p).alias("c_two_ledger"),
        (b != p).alias("c_one_side"),
        twin.alias("c_twin"),
        *[F.col(c).alias("c_" + c) for c in DEBIT_CELLS + CREDIT_CELLS],
    ]
    if with_text:
        cols += [F.col("description").alias("c_description"), F.col("comment").alias("c_comment")]
    return catalog.select(*cols)


@dataclass(frozen=True)
class Rules:
    """A prepared catalog in ``blocks`` of at most ``BROADCAST_BYTES`` each (column ``c_block``)."""

    codes: DataFrame
    blocks: int
    with_text: bool


def rules_of(catalog: DataFrame, with_text: bool) -> Rules:
    """Prepare the catalog for joins; its bytes are measured in one scan of this reference table."""
    text = F.octet_length(F.concat_ws("", *PAYLOAD_COLUMNS))
    size = catalog.agg(F.coalesce(F.sum(text + 100), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BROADCAST_BYTES))
    codes = prepare_catalog(catalog, with_text)
    if blocks == 1:
        return Rules(F.broadcast(codes), 1, with_text)
    return Rules(codes.withColumn("c_block", F.pmod(F.xxhash64("tc"), F.lit(blocks))), blocks, with_text)


def spread_requests(reqs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Hash-partition requests by key into the configured number of shuffle partitions.

    The theta join costs requests x codes regex tests, so its parallelism must follow the
    number of requests, not their bytes; an explicit partition count is kept as is by adaptive
    execution, which would otherwise coalesce a few megabytes of requests into one task. The
    key partitioning is reused by the anti join, the twin window and the per-request
    aggregation downstream.
    """
    n = int(reqs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reqs.repartition(n, *key_cols)


def validity(reqs: DataFrame) -> Column:
    """True when every non-empty term and the keyword pattern compile."""
    terms = F.concat(F.col("debit_terms"), F.col("credit_terms"))
    return F.forall(terms, term_is_valid) & (F.col("kw").isNull() | F.coalesce(compiles(F.col("kw")), F.lit(False)))


def _term_names(n_terms: int) -> list[str]:
    return [f"{side}{k + 1}" for side in "dc" for k in range(n_terms)]


def _term_columns(level: Column, n_terms: int) -> list[Column]:
    """Shortened terms of a level as d1, d2, ... and c1, c2, ..., NULL when absent or ''."""
    out = []
    for side, prefix in (("debit_terms", "d"), ("credit_terms", "c")):
        for k in range(n_terms):
            t = shorten(F.get(F.col(side), k), level)
            out.append(F.when(t != F.lit(""), t).alias(f"{prefix}{k + 1}"))
    return out


def level_rows(
    reqs: DataFrame, key_cols: list[str], levels: Column, n_terms: int = SLOT_TERMS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per request and level with the shortened terms, keeping only compiling levels.

    ``levels`` is an array expression of the levels to produce. A level whose shortened terms
    do not all compile contributes nothing. ``n_terms`` is the largest number of terms on a side.
    """
    kept = [*key_cols, *(c for c in ("fiscal_year", "categories", "kw", *keep) if c not in key_cols)]
    terms = [c for c in ("debit_terms", "credit_terms") if c not in kept]
    base = reqs.select(*kept, *terms, F.explode(levels).alias("level"))
    with_terms = base.select(*kept, "level", *_term_columns(F.col("level"), n_terms))
    names = _term_names(n_terms)
    ok = reduce(lambda a, b: a & b, [term_is_valid(F.col(n)) for n in names])
    return with_terms.where(ok).select(
        "*",
        reduce(or_, [F.col(n).isNotNull() for n in names]).alias("has_terms"),
        *[F.coalesce(is_literal(F.col(n)), F.lit(True)).alias(n + "_lit") for n in names],
    )


def match_condition(rules: Rules, n_terms: int = SLOT_TERMS) -> Column:
    """Join condition between a level row and a prepared catalog row."""
    debit_cells = [F.col("c_" + c) for c in DEBIT_CELLS]
    credit_cells = [F.col("c_" + c) for c in CREDIT_CELLS]
    terms = [(F.col(n), F.col(n + "_lit")) for n in _term_names(n_terms)]
    cond = (F.col("fiscal_year") == F.col("c_year")) & (
        F.col("categories").isNull() | F.array_contains(F.col("categories"), F.col("c_letter"))
    )
    cond = cond & account_match(
        terms[:n_terms], terms[n_terms:], F.col("has_terms"), F.col("c_complete"), debit_cells, credit_cells
    )
    if rules.with_text:
        cond = cond & keyword_match(F.col("kw"), F.col("c_description"), F.col("c_comment"))
    return cond


def join_rules(
    rows: DataFrame, rules: Rules, how: str = "inner", n_terms: int = SLOT_TERMS, also: Column | None = None
) -> DataFrame:
    """Join level rows with the codes they match; ``also`` is a further condition.

    With several blocks an outer join gives a row without a code for each block that has no match.
    """
    cond = match_condition(rules, n_terms)
    if rules.blocks > 1:
        rows = rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(rules.blocks - 1))))
        cond = (F.col("_block") == F.col("c_block")) & cond
    return rows.join(rules.codes, cond if also is None else also & cond, how)


def exact_pairs(reqs: DataFrame, rules: Rules, key_cols: list[str], n_terms: int = SLOT_TERMS) -> DataFrame:
    """Level-0 pairs of valid requests."""
    rows = level_rows(reqs, key_cols, F.array(F.lit(0)), n_terms)
    return join_rules(rows, rules, n_terms=n_terms).select(*key_cols, "level", *CODE_FIELDS)


def close_levels(depth: int) -> Column:
    """The levels 1..depth; none for a depth under 1."""
    return F.array(*[F.lit(level) for level in range(1, depth + 1)]).cast("array<int>")


def close_pairs(reqs: DataFrame, rules: Rules, key_cols: list[str], depth: int, n_terms: int = SLOT_TERMS) -> DataFrame:
    """Close-tier pairs: levels 1..depth united, each twin group reduced to its best code.

    One window over (request, twin group) ordered by (level, tc_pos) both keeps a code's lowest
    level and drops twins, because a code and its twins share a group. The window's partitioning
    is implied by the request key, so it adds no shuffle after the distinct requests.
    """
    rows = level_rows(reqs, key_cols, close_levels(depth), n_terms)
    pairs = join_rules(rows, rules, n_terms=n_terms).select(*key_cols, "level", *CODE_FIELDS)
    w = Window.partitionBy(*key_cols, "c_twin").orderBy("level", "tc_pos")
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def pattern_pairs(reqs: DataFrame, catalog: DataFrame, key_cols: list[str], depth: int, with_text: bool, n_terms: int = SLOT_TERMS) -> DataFrame:
    """Tiered pairs of requests whose terms may be patterns, by a theta join.

    Each tier joins the catalog once: the codes found exactly travel with their request, and only
    requests that have none are expanded to the close levels.
    """
    rules = rules_of(catalog, with_text)
    valid = spread_requests(reqs.where(validity(reqs)), key_cols)
    rest = [c for c in ("fiscal_year", "categories", "kw", "debit_terms", "credit_terms") if c not in key_cols]
    code = F.struct("level", *CODE_FIELDS)
    first = join_rules(level_rows(valid, key_cols, F.array(F.lit(0)), n_terms, tuple(rest)), rules, "left", n_terms)
    tried = first.groupBy(*key_cols).agg(
        *[F.any_value(c).alias(c) for c in rest], F.collect_list(F.when(F.col("tc").isNotNull(), code)).alias("_exact")
    )
    found = F.size("_exact") > 0
    levels = F.when(found, F.array(F.lit(0))).otherwise(close_levels(depth))
    second = join_rules(level_rows(tried, key_cols, levels, n_terms, ("_exact",)), rules, "left", n_terms, also=~found)
    tier = F.when(found, F.lit("exact")).otherwise(F.lit("close"))
    pairs = second.select(*key_cols, tier.alias("tier"), F.inline(F.when(found, F.col("_exact")).otherwise(F.array(code))))
    return pairs.where(F.col("tc").isNotNull())


def best_of_twins(pairs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep each exact code once, and of close payload twins only the code with the smallest (level, tc_pos)."""
    group = F.when(F.col("tier") == "close", F.col("c_twin")).otherwise(F.col("tc_pos"))
    w = Window.partitionBy(*key_cols, group).orderBy("level", "tc_pos")
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def split_requests(reqs: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Requests of plain terms, and those with a pattern among their terms.

    The requests are computed once, where the session names a shared folder to keep them in.
    """
    rest = [c for c in reqs.columns if c not in key_cols]
    once = reqs.groupBy(*key_cols).agg(*[F.any_value(c).alias(c) for c in rest], F.bool_and(all_literal()).alias("_literal"))
    once = settle_if_shared(once)
    return once.where("_literal").drop("_literal"), once.where("not _literal").drop("_literal")


def tiered_pairs(
    reqs: DataFrame, catalog: DataFrame, key_cols: list[str], depth: int, with_text: bool, n_terms: int | None = SLOT_TERMS, settled: bool = False
) -> DataFrame:
    """Exact pairs, plus close pairs for valid requests without any.

    ``reqs`` must hold one row per key. The pairs carry ``tier`` 'exact' or 'close'. Without keywords,
    requests of plain terms are answered from the term index; patterns need the theta join, for
    which ``n_terms`` is the largest number of terms on a side (None: it is counted). ``settled`` requests
    are stored already and aren't stored again.
    """
    if with_text:
        return best_of_twins(pattern_pairs(reqs, catalog, key_cols, depth, True, n_terms), key_cols)
    plain, patterns = (reqs.where(all_literal()), reqs.where(~all_literal())) if settled else split_requests(reqs, key_cols)
    if n_terms is None:
        n_terms = max(1, patterns.agg(F.max(F.greatest(F.size("debit_terms"), F.size("credit_terms")))).first()[0] or 0)
    indexed = literal_pairs(plain, prepare_catalog(catalog, False), key_cols, depth, CODE_FIELDS)
    return best_of_twins(indexed, key_cols).unionByName(best_of_twins(pattern_pairs(patterns, catalog, key_cols, depth, False, n_terms), key_cols))


def summarize_pairs(pairs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per request: its codes ordered by (level, tc_pos), tier, best level and ledger flags."""
    item = F.struct("level", "tc_pos", "tc")
    return pairs.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(item)).alias("codes"),
        F.first("tier").alias("tier"),
        F.min("level").alias("best_level"),
        F.bool_or("c_two_ledger").alias("two_ledger"),
        F.bool_or(F.col("c_one_side") & (F.col("level") == 0)).alias("single_ledger"),
    )
