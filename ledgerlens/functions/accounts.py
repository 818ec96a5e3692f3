"""Column expressions over account slots and catalog account cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import ACCOUNT_CELLS, MISSING_TOKENS, SLOT_WIDTH


def missing_as_null(slot: Column) -> Column:
    """NULL when the slot is NULL or one of the missing-value tokens, else the text unchanged."""
    return F.when(slot.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(slot)


def normalize_slot(slot: Column) -> Column:
    """The matching form of a slot: '' when missing, else its first six characters, untrimmed."""
    return F.coalesce(F.substring(missing_as_null(slot.cast("string")), 1, SLOT_WIDTH), F.lit(""))


def shorten(term: Column, n) -> Column:
    """Drop the last ``n`` characters of a term; a term of ``n`` characters or fewer becomes ''."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.substring(term, F.lit(1), F.greatest(F.length(term) - n_col, F.lit(0)))


def non_empty(cell: Column) -> Column:
    """True when a cell is neither NULL nor ''."""
    return F.coalesce(cell != F.lit(""), F.lit(False))


def digit_runs(cell: Column) -> Column:
    """The maximal runs of ASCII digits in a cell, as an array; empty for NULL or ''."""
    return F.coalesce(F.regexp_extract_all(cell, F.lit("[0-9]+"), 0), F.array().cast("array<string>"))


def all_cell_accounts(prefix: str = "") -> Column:
    """Distinct accounts listed in any of a catalog row's six account cells."""
    return F.array_distinct(F.flatten(F.array(*[digit_runs(F.col(prefix + c)) for c in ACCOUNT_CELLS])))
