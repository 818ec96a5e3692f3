"""Regular-expression helpers and the account-match rule, as JVM-side column expressions.

Terms are Java regular expressions searched anywhere in a cell, case-sensitively. Patterns
typed by users can be invalid; validity is tested with the JVM's own regex compiler through
``try_reflect``, so an invalid pattern yields NULL instead of failing the job, and the
validity test agrees exactly with the engine that later evaluates the pattern.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that give a regular expression a meaning other than its literal text.
_META = r"[\\^$.|?*+()\[\]{}]"

KEYWORD_FLAGS = "(?iu)"


def compiles(pattern: Column) -> Column:
    """True when ``pattern`` is a valid Java regular expression; NULL for a NULL pattern."""
    return F.when(
        pattern.isNotNull(),
        F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull(),
    )


def term_is_valid(term: Column) -> Column:
    """True for a NULL or '' term (it does not constrain) and for a compilable pattern."""
    return F.coalesce(term == F.lit(""), F.lit(True)) | F.coalesce(compiles(term), F.lit(False))


def is_literal(term: Column) -> Column:
    """True when the term holds no regex metacharacter, so a substring test gives the same answer."""
    return ~term.rlike(_META)


def terms_are_valid(terms: list[Column]) -> Column:
    """True when each term is valid. The compiler, which is slow to call, only sees terms of rows that hold a metacharacter."""
    plain = is_literal(F.concat_ws("", *terms))
    return plain | reduce(and_, [term_is_valid(t) for t in terms])


def keyword_pattern(keyword: Column) -> Column:
    """The case-insensitive pattern for a keyword; NULL when the keyword is NULL or ''."""
    return F.when(F.coalesce(keyword, F.lit("")) != F.lit(""), F.concat(F.lit(KEYWORD_FLAGS), keyword))


def _hits(term: Column, literal: Column, cells: list[Column]) -> Column:
    """The term occurs in at least one of the cells."""
    as_text = reduce(or_, [F.coalesce(c.contains(term), F.lit(False)) for c in cells])
    as_regex = reduce(or_, [F.coalesce(F.regexp_like(c, term), F.lit(False)) for c in cells])
    return F.when(literal, as_text).otherwise(as_regex)


def term_satisfied(term: Column, literal: Column, cells: list[Column]) -> Column:
    """A NULL term imposes nothing; any other term must occur in one of the cells."""
    return term.isNull() | _hits(term, literal, cells)


def account_match(
    debit_terms: list[tuple[Column, Column]],
    credit_terms: list[tuple[Column, Column]],
    has_terms: Column,
    payload_complete: Column,
    debit_cells: list[Column],
    credit_cells: list[Column],
) -> Column:
    """The account-match rule for one code.

    ``debit_terms`` and ``credit_terms`` are (term, is_literal) pairs where a term that does not
    constrain is NULL. With no constraining term every code matches; otherwise a code must have
    no NULL payload column and every debit term must occur in a debit cell and every credit term
    in a credit cell, where different terms may hit different ledgers.
    """
    conds = [term_satisfied(t, lit, debit_cells) for t, lit in debit_terms]
    conds += [term_satisfied(t, lit, credit_cells) for t, lit in credit_terms]
    return F.when(~has_terms, F.lit(True)).otherwise(payload_complete & reduce(and_, conds))


def keyword_match(pattern: Column, description: Column, comment: Column) -> Column:
    """A NULL pattern keeps every code; otherwise description or comment must match it."""
    return pattern.isNull() | F.coalesce(F.regexp_like(description, pattern), F.lit(False)) | F.coalesce(
        F.regexp_like(comment, pattern), F.lit(False)
    )
