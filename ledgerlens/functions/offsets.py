"""Array expressions that cancel accounts appearing on both sides of a journal entry.

Both sides always start with three terms (blank slots are ''), so the rules below are written
for that shape; every expression is a built-in higher-order function on a three-element array.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _drop_first_of(arr: Column, values: Column) -> Column:
    """Remove the first occurrence of each (distinct) value of ``values`` from ``arr``."""
    return F.filter(
        arr,
        lambda x, i: ~(F.array_contains(values, x) & (i == F.array_position(arr, x) - 1)),
    )


def offset_common(debits: Column, credits: Column) -> tuple[Column, Column]:
    """Offsetting: each distinct value on both sides loses one occurrence from one side.

    Values are visited in ascending code-point order ('' first). A value leaves the debits when
    they are longer than the credits, else the credits. From three terms on each side this
    alternates: the first, third, ... common values leave the credits, the second the debits.
    """
    common = F.array_sort(F.array_intersect(debits, credits))
    odd = F.filter(common, lambda x, i: i % 2 == 0)
    even = F.filter(common, lambda x, i: i % 2 == 1)
    return _drop_first_of(debits, even), _drop_first_of(credits, odd)


def _typed_once(value: Column, side: list[Column]) -> Column:
    """``value`` where exactly one slot of the side holds it, else NULL."""
    return F.when(reduce(add, [(slot == value).cast("int") for slot in side]) == 1, value)


def offset_signature(common: Column, debits: list[Column], credits: list[Column]) -> tuple[Column, Column]:
    """The matching terms that ``offset_common`` leaves of three slots a side: distinct, sorted, without blanks.

    ``common`` holds the values of both sides, distinct and sorted. A value that loses one occurrence only leaves the terms
    if its side has no other. This is short enough to be compiled, which counts where every line is read.
    """
    one = lambda i: F.get(common, F.lit(i))
    left = lambda side, gone: F.sort_array(F.array_except(F.array(*side), F.array(F.lit(""), *[_typed_once(v, side) for v in gone])))
    return left(debits, [one(1)]), left(credits, [one(0), one(2)])


def _keep_beyond(arr: Column, other: Column) -> Column:
    """Keep the k-th copy of a value only when k exceeds that value's count on the other side."""
    return F.filter(
        arr,
        lambda x, i: F.size(F.filter(F.slice(arr, 1, i + 1), lambda y: y == x))
        > F.size(F.filter(other, lambda y: y == x)),
    )


def net_common(debits: Column, credits: Column) -> tuple[Column, Column]:
    """Netting: each shared value loses min(debit copies, credit copies) copies from both sides."""
    return _keep_beyond(debits, credits), _keep_beyond(credits, debits)


def signature_side(terms: Column) -> Column:
    """A side's matching terms: blanks and repeats removed, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(terms, lambda x: x != F.lit(""))))
