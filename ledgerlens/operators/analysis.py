"""Batch analysis of journal-entry lines against a catalog edition.

Lines are reduced to distinct signatures (the offset terms, the edition and the selected
categories). The signatures alone are matched to the broadcast catalog; the per-signature
result is then joined back to every line, so repeated lines and repeated account combinations
cost nothing extra and a hot signature is matched once. The join back hashes the signature results of
a partition and lets the lines stream past them unsorted, so a signature that holds a large share of
the lines takes no more memory than any other; adaptive execution splits its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import (
    CATEGORY_LETTERS,
    CLOSE_MATCHES,
    DEFAULT_DEPTH,
    EXACT_MATCHES,
    INVALID_PATTERN,
    MISSING_BUDGETARY,
    MISSING_PROPRIETARY,
    NO_MATCHES,
    SLOT_TERMS,
    SLOTS,
)
from ..session import settle_if_shared
from .entries import normalize_accounts, with_signature
from .matching import summarize_pairs, tiered_pairs, validity

SIG_KEY = ["fiscal_year", "categories", "debit_terms", "credit_terms"]


def categories_or_default(categories: Column) -> Column:
    """A batch's category selection: NULL means A to H; the list is sorted so equal sets agree."""
    default = F.array(*[F.lit(c) for c in CATEGORY_LETTERS])
    return F.array_sort(F.array_distinct(F.coalesce(categories, default)))


def literal_categories(categories) -> Column:
    letters = sorted(set(CATEGORY_LETTERS if categories is None else categories))
    return F.array(*[F.lit(c) for c in letters]).cast("array<string>")


def prepare_lines(lines: DataFrame, edition_year: Column, categories: Column, netting: bool = False) -> DataFrame:
    """Normalised slots plus the signature key columns used for matching."""
    norm = with_signature(normalize_accounts(lines), netting)
    return norm.withColumns(
        {
            "_sig_year": edition_year.cast("int"),
            "_sig_categories": categories,
        }
    )


def signatures_of(prepared: DataFrame) -> DataFrame:
    """Distinct matching requests, one per signature key."""
    return prepared.select(
        F.col("_sig_year").alias("fiscal_year"),
        F.col("_sig_categories").alias("categories"),
        F.col("sig_debits").alias("debit_terms"),
        F.col("sig_credits").alias("credit_terms"),
    ).distinct().withColumn("kw", F.lit(None).cast("string"))


def signature_pairs(prepared: DataFrame, catalog: DataFrame, depth: int = DEFAULT_DEPTH, n_terms: int | None = SLOT_TERMS):
    """(distinct signatures, tiered pairs per signature).

    The lines are read for their signatures once, where the session names a shared folder to keep these in.
    """
    sigs = settle_if_shared(signatures_of(prepared))
    return sigs, tiered_pairs(sigs, catalog, SIG_KEY, depth, with_text=False, n_terms=n_terms, settled=True)


def signature_results(prepared: DataFrame, catalog: DataFrame, depth: int = DEFAULT_DEPTH, n_terms: int | None = SLOT_TERMS) -> DataFrame:
    """Per signature that matched or is invalid: validity, its codes in order as text, their number, tier, level and flags.

    Signatures that are valid but match nothing are absent, so the table only grows with the
    signatures that carry a result; lines that find no row are unmatched.
    """
    sigs, pairs = signature_pairs(prepared, catalog, depth, n_terms)
    summary = summarize_pairs(pairs, SIG_KEY).select(
        *SIG_KEY, F.lit(True).alias("valid"), F.array_join("codes.tc", ", ").alias("code_list"), F.size("codes").alias("code_count"),
        "tier", "best_level", "two_ledger", "single_ledger")
    invalid = sigs.where(~validity(sigs)).select(*SIG_KEY, F.lit(False).alias("valid"))
    return summary.unionByName(invalid, allowMissingColumns=True)


def join_signature(prepared: DataFrame, per_sig: DataFrame, how: str = "left") -> DataFrame:
    """Attach per-signature columns to each prepared line."""
    renamed = per_sig.withColumnsRenamed(
        {
            "fiscal_year": "_sig_year",
            "categories": "_sig_categories",
            "debit_terms": "sig_debits",
            "credit_terms": "sig_credits",
        }
    )
    return prepared.join(renamed, ["_sig_year", "_sig_categories", "sig_debits", "sig_credits"], how)


def result_columns(of: str = "") -> dict[str, Column]:
    """matching_tcs, match_type, potential_concern, n_codes from the joined signature result.

    ``of`` is put before the names of its columns, for example that of a struct which holds them.
    """
    col = lambda name: F.col(of + name)
    valid = F.coalesce(col("valid"), F.lit(True))
    matched = valid & col("code_list").isNotNull()
    tcs = F.when(matched, col("code_list"))
    match_type = (
        F.when(~valid, F.lit(INVALID_PATTERN))
        .when(matched & (col("tier") == "exact"), F.lit(EXACT_MATCHES))
        .when(matched & (col("tier") == "close"), F.lit(CLOSE_MATCHES))
    )
    concern = F.when(
        matched & F.coalesce(col("two_ledger"), F.lit(False)),
        F.when(F.col("starts_with_4"), F.lit(MISSING_PROPRIETARY)).otherwise(F.lit(MISSING_BUDGETARY)),
    ).otherwise(F.lit(""))
    return {
        "matching_tcs": tcs,
        "match_type": match_type.cast("string"),
        "potential_concern": concern,
        "n_codes": F.when(matched, col("code_count")).otherwise(F.lit(0)),
        "best_level": F.when(matched, col("best_level")),
        "single_ledger": F.when(matched & F.coalesce(col("single_ledger"), F.lit(False)), F.lit("Yes")),
    }


def analyze_lines(
    lines: DataFrame,
    catalog: DataFrame,
    edition_year: Column,
    categories: Column,
    depth: int = DEFAULT_DEPTH,
    netting: bool = False,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Every line with normalised slots and its analysis columns; one row per input row.

    Signatures are taken from ``loads`` if given: stored rows that ``lines`` were chosen from. To match a few signatures
    that no chosen line has costs far less than to choose the lines twice.

    With ``netting`` shared accounts are netted in full instead of offset, and a line that this
    leaves without terms gets 'No Matches' instead of being matched.
    """
    prepared = prepare_lines(lines, edition_year, categories, netting)
    emptied = (F.size("sig_debits") == 0) & (F.size("sig_credits") == 0)
    asked = prepared if loads is None else prepare_lines(loads.select(*SLOTS, categories.alias("_categories")).distinct(), edition_year, F.col("_categories"), netting)
    found = signature_results(asked.where(~emptied) if netting else asked, catalog, depth)
    out = join_signature(prepared, found.hint("shuffle_hash")).withColumns(result_columns())
    if netting:
        out = out.withColumns({c: F.when(emptied, F.lit(NO_MATCHES)).otherwise(F.col(c)) for c in ("matching_tcs", "match_type")})
    return out


def line_pairs(
    lines: DataFrame,
    catalog: DataFrame,
    edition_year: Column,
    categories: Column,
    tier: str,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """One row per (line, code) of the given tier; repeated lines give repeated pairs."""
    prepared = prepare_lines(lines, edition_year, categories)
    pairs = signature_pairs(prepared, catalog, 0 if tier == "exact" else depth)[1].where(F.col("tier") == tier)
    chosen = pairs.select(*SIG_KEY, "tc", "tc_pos", "level")
    return join_signature(prepared, chosen, "inner")
